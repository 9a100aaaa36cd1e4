SELECT base_symbol, exchange, close_price, event_ts FROM newest
