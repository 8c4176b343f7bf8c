"""Test daily active user counts across incremental batches. All messages are synthetic."""

import json
from base64 import b64encode
from datetime import date

from millrace.plans.shop.activity import ActivityPipeline
from millrace.plans.shop.messages import parse_events
from tests.support import to_sorted_rows, create_df, write_landing_file, rows

MICROS_PER_DAY = 86_400_000_000


def event(user_id, timestamp_micros) -> bytes:
    return json.dumps(
        {"user_id": user_id, "event_timestamp": timestamp_micros}
    ).encode()


def test_counts_each_user_once_per_day_across_sources_and_runs(spark, tmp_path):
    history_df = parse_events(
        create_df(spark, [(event("ann", 1),), (event("ann", 2),)], "msg_value binary")
    )
    batches = [
        [event("ann", 3), event(None, MICROS_PER_DAY), b"{cut"],
        [event("Ann", MICROS_PER_DAY - 1), event("ann", 3)],
        [],
    ]
    for batch_id, messages in enumerate(batches):
        lines = [
            json.dumps({"msg_value": b64encode(message).decode()})
            for message in messages
        ]
        pipeline = ActivityPipeline(spark, str(tmp_path / "layers"))
        pipeline.refresh(
            write_landing_file(tmp_path / "in", f"{batch_id}.json", *lines), history_df
        )
    assert rows(pipeline.gold.read()) == to_sorted_rows(
        [(date(1970, 1, 1), 2), (date(1970, 1, 2), 0), (None, 0)]
    )
    assert (pipeline.bronze.read().count(), pipeline.silver.read().count()) == (5, 7)
