class_name, instructor, location, start_ts, end_ts, capacity, spots_available, status, url
