SELECT DISTINCT location, parameter, unit, ts, value FROM usable_messages
