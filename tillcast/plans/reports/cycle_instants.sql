-- Three refreshes of every store that was asked for.
SELECT store_id, DATE '2017-03-08' + unnest([TIME '12:30:59', TIME '17:30:59', TIME '18:30:59']) AS as_of
FROM (SELECT DISTINCT store_id FROM refresh_requests)
