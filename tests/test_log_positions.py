"""Tests that verify time slot readiness and rewind offsets against individual messages."""

from datetime import timedelta

from tests.support.model import assert_rows, distinct, group_by, collect_rows
from tests.support.odd_tables import LEAP_DAY
from weirhouse.columns import ENVELOPE_SCHEMA
from weirhouse.operators.broker import compute_rewind_offsets
from weirhouse.operators.positions import compute_progress_by_slot
from weirhouse.plans import message_log
from weirhouse.runtime import create_local_dataframe
from weirhouse.sources.tables import SCHEMAS

SLOTS = [LEAP_DAY + timedelta(minutes=30 * index) for index in range(3)]


def slot_of(message):
    timestamp = message.msg_timestamp
    return timestamp.replace(
        minute=timestamp.minute // 30 * 30, second=0, microsecond=0
    )


def small_log(spark):
    """Build a log with messages in slots 0 and 2 on partition 0, and in slot 1 on partition 1."""
    messages = (0, 10, SLOTS[0]), (0, 11, SLOTS[2]), (1, 20, SLOTS[1])
    return create_local_dataframe(
        spark, [(None, None, "t", *row, 0) for row in messages], ENVELOPE_SCHEMA
    )


def test_missing_or_out_of_range_offset_blocks_readiness(spark, workspace):
    positions = {"whole": {0: 12, 1: 21}, "missing": {0: 12}, "lost": {0: 12, 1: 99}}
    rows = [
        (c, 0, "t", p, offset, LEAP_DAY)
        for c, offsets in positions.items()
        for p, offset in offsets.items()
    ]
    offsets_df = create_local_dataframe(spark, rows, SCHEMAS["consumer_offsets"])
    ready_df = compute_progress_by_slot(offsets_df, small_log(spark), workspace).filter(
        "ready"
    )
    expected = [("missing", SLOTS[0]), *(("whole", slot) for slot in SLOTS)]
    assert_rows(ready_df.select("consumer", "slot_start"), expected)


def test_slot_is_ready_only_when_all_messages_up_to_its_end_are_consumed(run, tables):
    saved_offsets = sorted(
        tables.table("consumer_offsets"), key=lambda row: row.epoch_id
    )
    expected = []
    for (consumer, topic), offset_rows in group_by(
        saved_offsets, lambda row: (row.consumer, row.topic)
    ).items():
        messages = distinct(tables.of_topic(topic))
        next_offsets = {row.partition_no: row.next_offset for row in offset_rows}
        consumed_slots, out_of_range = [], False
        for partition, log in group_by(
            messages, lambda message: message.partition_no
        ).items():
            offsets = [message.msg_offset for message in log]
            if (
                partition in next_offsets
                and min(offsets) <= next_offsets[partition] <= max(offsets) + 1
            ):
                consumed_slots += [
                    slot_of(m) for m in log if m.msg_offset < next_offsets[partition]
                ]
            else:
                out_of_range |= partition in next_offsets
        produced_slots = list(map(slot_of, messages))
        for slot in set(produced_slots):
            is_complete = sum(s <= slot for s in consumed_slots) == sum(
                s <= slot for s in produced_slots
            )
            counts = consumed_slots.count(slot), produced_slots.count(
                slot
            ) - consumed_slots.count(slot)
            expected.append(
                (consumer, topic, slot, *counts, is_complete and not out_of_range)
            )
    assert_rows(run(message_log.partition_readiness), expected)


def test_rewind_offsets_include_empty_slots(spark):
    rewind_df = compute_rewind_offsets(small_log(spark)).orderBy(
        "partition_no", "slot_start"
    )
    offsets_and_counts = [row[3:] for row in collect_rows(rewind_df)]
    assert offsets_and_counts == [(10, 2), (11, 1), (11, 1), (20, 1), (20, 1), (21, 0)]


def test_rewind_offset_is_first_offset_at_or_after_slot_start(run, tables):
    expected = []
    for (topic, partition), log in group_by(
        tables.messages, lambda m: (m.topic, m.partition_no)
    ).items():
        end_offset = max(message.msg_offset for message in log) + 1
        for slot in set(map(slot_of, tables.of_topic(topic))):
            start_offset = min(
                (m.msg_offset for m in log if m.msg_timestamp >= slot),
                default=end_offset,
            )
            expected.append(
                (topic, partition, slot, start_offset, end_offset - start_offset)
            )
    assert_rows(run(message_log.rewind_offsets), expected)
