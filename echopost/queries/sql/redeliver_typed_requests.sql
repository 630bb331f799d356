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
), copies AS (
    SELECT *, 'immediate' AS emission, request_key AS out_key, record_ms AS emit_ms
    FROM requests
    UNION ALL
    SELECT *, 'delayed', sha256(payload),
           greatest(record_ms + 60000, epoch_ms(date_trunc('millisecond', received_ts)) + 1)
    FROM requests
)
SELECT request_id, emission, out_key, emit_ms, version, correlation_id, client_time_zone,
       {
           'id': inputs.id, 'starttime': inputs.starttime, 'opcode': inputs.opcode,
           'msisdn': inputs.msisdn, 'customer_id': inputs.customer_id, 'second': 'Y'
       } AS inputs
FROM copies
