"""Sheets that reports count twice, compared with all pairs of sheets."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from supplygrid.operators.repeats import line_counts, repeated_sheets, sheet_classes
from supplygrid.plans.senders import double_counted_sheets
from supplygrid.sources.facts import load_fulfilment, load_replenishment
from supplygrid.sources.tables import Tables


def all_pairs(lines: dict[int, Counter], sent: dict[int, object], qty: int, min_share: float) -> dict:
    """{sheet: (repeated sheet, lines, shared lines, their quantity)} by comparing every sheet with every earlier one."""
    found = {}
    for a, own in lines.items():
        n, best = sum(own.values()), None
        for b, other in lines.items():
            shared = own & other
            size = sum(shared.values())
            if (sent[b], b) < (sent[a], a) and size and size >= min_share * n and (best is None or (-size, sent[b], b) < best[:3]):
                values = [line[qty] * k for line, k in shared.items() if line[qty] is not None]
                best = (-size, sent[b], b, sum(values) if values else None)
        if best:
            found[a] = (best[2], n, -best[0], best[3])
    return found


@pytest.mark.parametrize("min_share", [0.3, 0.5, 1.0])
def test_made_up_sheets(spark, min_share):
    rnd, rows, sent = random.Random(3), [], {}
    for sheet in range(60):
        sent[sheet] = rnd.randrange(20)
        earlier = rnd.randrange(max(sheet, 1))
        copied = [r[1:] for r in rows if r[0] == earlier] if sheet % 3 else []
        own = [(rnd.choice(["A", "B", None]), rnd.choice(["A", None, "C"]), rnd.choice([None, Decimal(rnd.randrange(3))])) for _ in range(rnd.randrange(1, 9))]
        rows += [(sheet, *r) for r in copied[:rnd.randrange(12)] + own[:rnd.randrange(1, 9)]]
    rows += [(s, "A", "A", None) for s in (60, 61, 62) for _ in range(s - 58)]  # one line, repeated
    sent |= {60: 1, 61: 1, 62: 1}
    lines = defaultdict(Counter)
    for sheet, *line in rows:
        lines[sheet][tuple(line)] += 1
    counts = line_counts(spark.createDataFrame(rows, "id long, town string, basepack string, stock decimal(18,2)"), "id", "stock").cache()
    sheets = sheet_classes(counts, spark.createDataFrame(list(sent.items()), "sheet long, sent_at long"))
    got = {r[0]: tuple(r[1:]) for r in repeated_sheets(counts, sheets, min_share).collect()}
    assert got == all_pairs(lines, sent, 2, min_share)


def test_lines_are_counted_by_number(spark):
    """Texts of lines don't travel, and a null is not an absent value."""
    rows = [(1, None, "A", None), (1, None, "A", None), (1, "A", None, None), (2, "A", None, None)]
    counts = line_counts(spark.createDataFrame(rows, "id long, town string, basepack string, stock decimal(18,2)"), "id", "stock")
    assert dict(counts.dtypes)["line"] == "bigint"
    assert sorted((r["sheet"], r["n"]) for r in counts.collect()) == [(1, 1), (1, 2), (2, 1)]


@pytest.mark.parametrize("resent", [False, True])
def test_loaded_sheets(spark, data_root, resent, tmp_path):
    folder = f"{data_root}/sf0.001"
    if resent:  # every third attachment is mailed again under another name, with products in lower case
        folder = str(tmp_path)
        for name in ("mail_attachments", "fill_sheet_rows", "rpl_sheet_rows"):
            rows = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
            again = rows.where("attachment_id % 3 = 0").selectExpr("attachment_id + 1000000 as attachment_id", *rows.columns[1:])
            if name == "mail_attachments":
                again = again.selectExpr(*[f"concat('Copy ', {c}) as {c}" if c == "file_name" else c for c in rows.columns])
            elif name == "fill_sheet_rows":
                again = again.selectExpr(*[f"lower({c}) as {c}" if c == "pack_size" else c for c in rows.columns])
            rows.union(again).write.parquet(f"{folder}/{name}.parquet")
    tables, want = Tables(spark, folder), {}
    sent = {r["attachment_id"]: r["sent_at"] for r in tables.mail.collect()}
    for feed, facts, qty in (("fill", load_fulfilment(tables), 3), ("replenishment", load_replenishment(tables), 5)):
        lines = defaultdict(Counter)
        for sheet, *line in facts.collect():
            lines[sheet][tuple(line)] += 1
        want |= {(feed, sheet): found for sheet, found in all_pairs(lines, sent, qty, 0.5).items()}
    assert {(r[0], r[1]): tuple(r[2:]) for r in double_counted_sheets(spark, folder).collect()} == want
    assert not resent or len(want) > 50
