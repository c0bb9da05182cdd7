SELECT * FROM response_levels
