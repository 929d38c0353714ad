-- Distinct short names of the current stations.
WITH {cte:_current_stations}
SELECT short_name FROM keys
