"""Models of booking behaviour, trained on the bronze layer."""
