SELECT * EXCLUDE view FROM top_movers WHERE view = 'absolute'
