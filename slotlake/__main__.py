from slotlake.cli import main

main()
