"""DataFrame operators; each takes and returns a DataFrame, batch or streaming."""
from eventflow.operators.joins import enrich, interval_join
from eventflow.operators.messages import (
    conform,
    decode_delimited,
    decode_json,
    distinct_messages,
    encode_json,
    encode_pair,
    payload_text,
    require_fields,
)
from eventflow.operators.ordering import first_n, sort_by
from eventflow.operators.text import tokenize, word_count
from eventflow.operators.transforms import derive, multiples
from eventflow.operators.windows import (
    running_count,
    sessions,
    sliding,
    tumbling,
    with_event_time,
)

__all__ = [
    "conform",
    "decode_delimited",
    "decode_json",
    "derive",
    "distinct_messages",
    "encode_json",
    "encode_pair",
    "enrich",
    "first_n",
    "interval_join",
    "multiples",
    "payload_text",
    "require_fields",
    "running_count",
    "sessions",
    "sliding",
    "sort_by",
    "tokenize",
    "tumbling",
    "with_event_time",
    "word_count",
]
