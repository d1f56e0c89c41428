WITH history AS (
    SELECT a177.num_value AS request_id, h.transaction_type_id AS kind, h.tran_client_date AS moment
    FROM transaction_headers h
    JOIN transaction_details a177 ON a177.transaction_id = h.transaction_id AND a177.transaction_subtype_id = 177
), requested AS (
    SELECT r.request_id, r.status_id, r.format_id,
           (SELECT min(moment) FROM history e WHERE e.request_id = r.request_id AND kind = 6033) AS requested_at
    FROM requests r
    WHERE r.request_kind = 'ill'
), arrived AS (
    SELECT *, (SELECT min(moment) FROM history e
               WHERE e.request_id = r.request_id AND kind = 6035 AND moment >= r.requested_at) AS arrived_at
    FROM requested r
), returned AS (
    SELECT *, (SELECT min(moment) FROM history e
               WHERE e.request_id = r.request_id AND kind = 6036 AND moment >= r.arrived_at) AS returned_at
    FROM arrived r
)
SELECT *, (arrived_at::DATE - requested_at::DATE)::INT AS days_to_arrive,
       (returned_at::DATE - arrived_at::DATE)::INT AS days_kept
FROM returned
