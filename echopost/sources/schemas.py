"""Explicit schemas as DDL strings. Readers never infer schemas from files."""

HEADERS = "array<struct<key:string,value:binary>>"

# A topic record. A recovered payload shares its source record's ID and has its own `item_no`.
RECORD = (
    "record_id bigint, partition_no bigint, log_offset bigint, record_key binary, record_value binary, "
    f"record_ts timestamp, arrival_ts timestamp, headers {HEADERS}, item_no int"
)

# The columns that uniquely identify a record.
IDENTITY_COLUMNS = ("record_id", "item_no")

# An output topic record as read by a consumer.
SENT_RECORD = RECORD.replace("record_id", "sent_id")

# An output copy. Key, value, timestamp and headers are sent; the other columns are lineage metadata.
COPY = (
    f"{RECORD}, emission string, record_ms bigint, wait_ms bigint, scheduled_ms bigint"
)

# A copy tagged with the number of the run that sent it.
TAGGED_COPY = f"{COPY}, run_no int"

# A deduplicated copy; `merged` counts the identical records it represents.
MERGED_COPY = f"{COPY}, merged bigint"

# A second copy that has not been sent yet.
PENDING = (
    "record_id bigint, partition_no bigint, log_offset bigint, arrival_ts timestamp, item_no int, record_ms bigint, "
    "wait_ms bigint, scheduled_ms bigint, release_ms bigint, content_key string, value string, emission string"
)

# A pending second copy for `merged` identical records, with the timestamp of the last one.
OPEN_ENTRY = f"{PENDING}, merged bigint, last_record_ms bigint"

# A quarantined record, stored unmodified.
REJECT = f"{RECORD}, reject_reason string"

# A payload recovered from a rejected record.
RECOVERED_RECORD = f"{RECORD}, repair string"

# A record released by the plain delay queue.
RELEASED_RECORD = f"{RECORD}, record_ms bigint, wait_ms bigint, scheduled_ms bigint, release_ms bigint"

# An archived record with its partition columns.
ARCHIVED_RECORD = f"{RECORD}, arrival_date date, arrival_hour int"

# A key-value store changelog entry: a put, or a delete (tombstone) if the value is null.
CHANGE = "change_id bigint, partition_no bigint, store_key string, store_value string, change_ts timestamp"

# A store entry that already has a timer registered on a worker.
TIMER = "store_key string, partition_no bigint, worker string"

LOG_LINE = "log_id bigint, worker string, line_text string"

# The fields that version 2 of the standard payload adds to version 1.
VERSION_2_PAYLOAD = (
    "struct<version:bigint,inputs:struct<id:bigint,amount:double>,"
    "meta:struct<channel:string,attempt:bigint,tags:array<string>>>"
)

_REQUEST_PAYLOAD = (
    "version bigint, correlation_id string, client_time_zone string, "
    "inputs struct<id:bigint,starttime:string,opcode:string,msisdn:string,customer_id:string,second:string>"
)

# A request with its payload in typed columns, and its output copy.
REQUEST = f"request_id bigint, request_key string, created_ts timestamp, received_ts timestamp, {_REQUEST_PAYLOAD}"
REQUEST_COPY = f"request_id bigint, emission string, out_key string, emit_ms bigint, {_REQUEST_PAYLOAD}"
