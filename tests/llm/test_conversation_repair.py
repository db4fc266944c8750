"""Repair of small conversations made up for the tests."""

import hashlib

from kardia.llm import conversation_repair
from kardia.llm.conversation_repair import conversation_digests, repair_conversations

SCHEMA = "conv_id long, turn int, role string, text string, step string, cost string"


def run(spark, rows):
    messages = spark.createDataFrame([(*r, "other", "columns") for r in rows], SCHEMA)
    report, repaired = repair_conversations(messages)
    texts = {}
    for r in repaired.dropDuplicates(["conv_id", "step"]).orderBy("conv_id", "step").collect():
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    return {r.conv_id: r for r in report.collect()}, texts, {r[0]: r[1] for r in conversation_digests(repaired).collect()}


def test_faults_and_edits(spark):
    report, texts, digests = run(spark, [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello."), (1, 2, "assistant", "Hello."),
        (1, 6, "user", " \t"), (1, 7, "user", "And then"), (1, 8, "user", "It ends."),
        (2, 3, "assistant", "Alone!"),
    ])
    one = report[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (3, 1, 1, 1, 3)
    assert (one.audit, one.cost) == ("KKKDDKR", 3 + 3 + 1 + 2)
    assert texts[1] == ["system:Be kind.", "user:Hello?", "assistant:Hello.", "user:And then", "assistant:It ends."]
    assert (report[2].audit, report[2].cost, texts[2]) == ("IK", 2, ["user:", "assistant:Alone!"])
    assert digests == {c: hashlib.sha256("\n".join(t).encode()).hexdigest() for c, t in texts.items()}


def test_odd_rows(spark):
    rows = [(None, None, None, None), (None, None, None, None), (None, 1, "tool", "x."), (3, None, "user", None),
            (4, None, "", "No role."), (5, 0, "user", "long " * 50_000 + "."), (5, 1, "assistant", "é!")]
    report, texts, digests = run(spark, rows)
    assert (report[None].audit, report[None].gaps, report[None].illegal) == ("DDD", 0, 2)
    assert None not in texts and 3 not in digests
    assert report[4].audit == "D" and report[5].audit == "KK" and len(texts[5][0]) > 200_000
    empty, _ = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert empty.count() == 0


def test_conversations_longer_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "_BLOCK", 16)
    rows = [(1, i // 3, "user" if i % 2 == 0 else "assistant", f"Message {i:03}.") for i in range(120)]
    report, texts, _ = run(spark, rows)
    assert (report[1].gaps, report[1].duplicate, len(report[1].audit)) == (0, 0, 120 + report[1].audit.count("I"))
    assert sum(t != "user:" and t != "assistant:" for t in texts[1]) == 120 - report[1].audit.count("D")
