-- The stores and instants that were asked for.
SELECT DISTINCT store_id, as_of FROM refresh_requests
