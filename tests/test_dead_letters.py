"""Tests for dead-letter repair and replay, using synthetic invalid messages."""

import pytest

from tests.comparing import rows
from tests.samples import (
    publish_messages,
    create_df,
    make_line,
    make_message,
    encode_payload,
    write_tables,
)
from tillflow.ingest.messages import decode_messages
from tillflow.plans.landing.queries import replay_dead_letters
from tillflow.sources.topics import FolderTopic
from tillflow.streaming.dead_letters import DeadLetterReplay
from tillflow.streaming.enriching import DEAD_LETTER_SCHEMA
from tillflow.streaming.flows import VerificationError

REPAIRED_DATES = {
    " 03/07/2024 00:05 ": "3/7/2024 0:05",
    "10/20/2024 09:00:59": "10/20/2024 9:00",
    "2/29/04 10:05": "2/29/2004 10:05",
    "0001-03-07 09:05": "3/7/0001 9:05",
    **dict.fromkeys(
        ["2/29/23 9:05", "3/7/24 9:05:00", "3/7/2024 9:05:60", "2024-03-07T09:05"]
    ),
    **dict.fromkeys(["2024-03-07 9:05", "003/7/2024 9:05", "\t3/7/2024 9:05", "nan"]),
}


def test_repairable_messages_land_exactly_once(spark, tmp_path):
    header = b"\x00\x00\x00\x00\x07"
    cases = [
        *(
            (make_line(invoice_date=raw_date), "bad_date", date)
            for raw_date, date in REPAIRED_DATES.items()
        ),
        (
            header + encode_payload(make_line(invoice_date="03/7/2024 9:05")),
            "malformed",
            "03/7/2024 9:05",
        ),
        (
            header + encode_payload(make_line(invoice_date="03/7/2024 9:05")),
            "malformed",
            "03/7/2024 9:05",
        ),
        (
            header + encode_payload(make_line(invoice_date="3/7/24 9:05")),
            "malformed",
            "3/7/2024 9:05",
        ),
        (header, "malformed", None),
        (None, "tombstone", None),
    ]
    messages = [make_message(n, value) for n, (value, *_) in enumerate(cases)] + [
        make_message(99, make_line())
    ]
    replayed_df = replay_dead_letters(
        spark, write_tables(tmp_path, topic_messages=messages)
    )
    assert rows(
        replayed_df.select("msg_offset", "reason", "times_landed", "invoice_date")
    ) == [
        (n, reason, int(date is not None), date)
        for n, (_, reason, date) in enumerate(cases)
    ]


def test_retried_replay_publishes_each_dead_letter_once(spark, tmp_path, monkeypatch):
    dead_letter = make_message(
        4, make_line(invoice_date="3/7/24 9:05"), reason="bad_date"
    )
    topic = FolderTopic(f"{tmp_path}/topic")
    dead_letters_df = create_df(spark, [dead_letter], DEAD_LETTER_SCHEMA)
    publish_messages(topic, [dead_letter])
    replay = DeadLetterReplay(spark, topic, f"{tmp_path}/ledger")

    def raise_storage_error(_):
        raise OSError("storage is gone")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage is gone"
    ):
        patch.setattr(topic, "append", raise_storage_error)
        replay.run(dead_letters_df)
    assert [replay.run(dead_letters_df), replay.run(dead_letters_df)] == [1, 0]

    landed_df = decode_messages(topic.read(spark))
    assert rows(
        replay.verify(dead_letters_df, landed_df).select("msg_offset", "times_landed")
    ) == [(4, 1)]
    with pytest.raises(VerificationError, match="1 republished letters"):
        replay.verify(dead_letters_df, landed_df.union(landed_df))
