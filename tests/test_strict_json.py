"""Tests for malformed response bodies and payloads that a lenient JSON parser would accept."""

import json
from aqcast.plans.messages import message_decode
from tests.builders import (
    MONDAY,
    make_message,
    collect_sorted,
    make_valid_message,
    weather,
    write_tables,
)


def test_rejects_trailing_non_whitespace_after_message(spark, tmp_path):
    valid_payload = make_valid_message(0, "starter", MONDAY)["payload"]
    suffixes = [b" \n", b",null]} junk", b',"x":null}} junk', b',"x":null', b"}}"]
    suffixes.append(b'},"items":{"x":{}')
    messages = [
        make_message(i, "starter", valid_payload + suffix)
        for i, suffix in enumerate(suffixes)
    ]
    decoded_df = message_decode(spark, write_tables(tmp_path, topic_messages=messages))
    assert collect_sorted(decoded_df, "verdict") == ["ok", *["malformed"] * 5]
