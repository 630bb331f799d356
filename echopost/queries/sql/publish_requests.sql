WITH requests AS (
    SELECT DISTINCT *,
           epoch_ms(date_trunc('millisecond', created_ts)) AS record_ms,
           CAST(to_json({
               'clientTimeZone': client_time_zone,
               'correlationId': correlation_id,
               'inputs': CASE WHEN inputs IS NOT NULL THEN {
                   'customer_id': inputs.customer_id, 'id': inputs.id, 'msisdn': inputs.msisdn,
                   'opcode': inputs.opcode, 'second': inputs.second, 'starttime': inputs.starttime
               } END,
               'version': version
           }) AS VARCHAR) AS payload
    FROM typed_requests
)
SELECT request_id, encode(request_key) AS record_key, encode(payload) AS record_value, record_ms
FROM requests
