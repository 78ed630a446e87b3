'([0-9]{1,2})[\s\v\x{85}\p{Z}]+(\p{L}+)'
