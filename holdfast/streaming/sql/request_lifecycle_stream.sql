SELECT * EXCLUDE (is_complaint) FROM request_lifecycles
