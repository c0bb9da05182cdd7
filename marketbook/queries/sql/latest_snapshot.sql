SELECT * FROM arbitrage_table QUALIFY retrieve_time = max(retrieve_time) OVER ()
