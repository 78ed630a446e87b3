'^[\s\v\x{85}\p{Z}]*((?:[01]?[0-9]|2[0-3]):[0-5]?[0-9])[\s\v\x{85}\p{Z}]*$'
