"""Raw sheets: headers, layouts, reply checks, positional fields and derived amounts."""

import datetime
from ledgerflow.operators.sheets import deduplicated_headers, sheet_layouts, sheet_samples
from ledgerflow.sources.tables import read_table

SHEET_SCHEMA = "run_id string, src_row bigint, cells array<string>"


def sheet(run_id, headers, data, width=None):
    width = width or len(headers)

    def pad(row):
        return list(row) + [None] * (width - len(row))

    rows = [(run_id, 1, pad(["banner"])), (run_id, 2, pad([])), (run_id, 3, pad(headers))]
    rows += [(run_id, 4 + i, pad(r)) for i, r in enumerate(data)]
    return rows


def test_header_dedup_examples(spark):
    rows = sheet("A", ["Name", "Name", "Amt", "Name", None, ""], []) + sheet("B", ["a", "a", "a_1"], [])
    df = spark.createDataFrame(rows, SHEET_SCHEMA)
    got = {(r.run_id, r.pos): r.name for r in deduplicated_headers(df).collect()}
    assert [got[("A", p)] for p in range(6)] == ["Name", "Name_1", "Amt", "Name_2", "nan", "nan_1"]
    assert [got[("B", p)] for p in range(3)] == ["a", "a_1", "a_1"]


def test_samples_take_three_rows(spark):
    rows = sheet("A", ["x", "x"], [["1", "nan"], ["2", None], ["3", " y "], ["4", "z"]])
    got = sheet_samples(spark.createDataFrame(rows, SHEET_SCHEMA)).collect()
    assert sorted((r.src_row, r.pos, r.name, r.value) for r in got) == [
        (4, 0, "x", "1"), (4, 1, "x_1", ""), (5, 0, "x", "2"), (5, 1, "x_1", ""), (6, 0, "x", "3"),
        (6, 1, "x_1", " y ")]


def test_layout_by_width(spark):
    rows = []
    for w in (42, 43, 85, 86, 88, 90, 91, 95):
        rows += sheet(f"W{w}", ["h"] * w, [])
    got = {r.run_id: (r.width, r.layout) for r in sheet_layouts(spark.createDataFrame(rows, SHEET_SCHEMA)).collect()}
    assert got == {"W42": (42, "error"), "W43": (43, "derived"), "W85": (85, "derived"), "W86": (86, "error"),
                   "W88": (88, "error"), "W90": (90, "error"), "W91": (91, "direct"), "W95": (95, "direct")}


RUNS_SCHEMA = "run_id string, source_kind string, discovery boolean"
REPLY_SCHEMA = "run_id string, attempt int, model string, requested_at timestamp, status string, reply_text string"
GOOD = '{"workday_id": 1, "cap_center": 6, "legal_entity": 41, "classification": 42}'


def derived_row(width):
    """A Billable, Unbilled row whose cost components equal their positions."""
    row = [None] * width
    for p in range(min(width, 37)):
        row[p] = str(p)
    for p, value in ((0, "W1"), (6, "CC"), (41, "LE"), (42, "Billable"), (79, "Unbilled")):
        if p < width:
            row[p] = value
    return row


def test_column_match_and_classifier_find_the_fields(spark, tables):
    from ledgerflow.config import STANDARD_POSITIONS
    from ledgerflow.operators.discovery import learned_roles
    from ledgerflow.plans.sheets import resolved_positions, _sheets, column_match_query

    mapping = {r.run_id: r.asDict() for r in resolved_positions(spark, tables).collect()}
    sheets = _sheets(spark, tables)
    widths = {r.run_id: r.width for r in sheets.where("src_row = 3").selectExpr("run_id", "size(cells) width")
              .collect()}
    found = {}
    for r in column_match_query(spark, tables).collect():
        found.setdefault(r.run_id, {})[r.field] = r.pos
    moved = []
    for run_id, m in mapping.items():
        truth = {f: m[f] for f in STANDARD_POSITIONS if m[f] is not None and m[f] < widths[run_id]}
        got = found.get(run_id, {})
        assert {f: got.get(f) for f in truth} == truth, run_id
        if any(m[f] != p for f, p in STANDARD_POSITIONS.items()):
            moved.append((run_id, truth))
    assert moved
    learned = {}
    for r in learned_roles(sheets).collect():
        learned.setdefault(r.run_id, {})[r.field] = r.pos
    for run_id, truth in moved:
        hits = sum(learned.get(run_id, {}).get(f) == p for f, p in truth.items())
        assert hits >= len(truth) - 1, (run_id, learned.get(run_id), truth)


def test_quarantine_report(spark, tables):
    from ledgerflow.plans.sheets import _sheets, sheet_layouts, workbook_quarantine_query

    got = {r.run_id: r for r in workbook_quarantine_query(spark, tables).collect()}
    errors = {r.run_id for r in sheet_layouts(_sheets(spark, tables)).collect() if r.layout == "error"}
    assert errors and errors <= set(got)
    for run_id, r in got.items():
        assert (r.withheld_rows == r.data_rows) == (run_id in errors) or r.data_rows == 0
        assert r.reason in ("layout_error", "reply_rejected", "layout_error_and_reply_rejected")


def test_reply_consistency_flags_a_swapped_reply(spark, data_root):
    import os

    from ledgerflow.plans.sheets import reply_consistency_query

    assert reply_consistency_query(spark, os.path.join(data_root, "sf0.01")).count() == 0
    flagged = reply_consistency_query(spark, os.path.join(data_root, "sf0.1")).collect()
    # The sf0.1 tables hold one used reply that swaps two fields.
    assert sorted((r.field, r.replied_pos, r.evidence_pos) for r in flagged) == [
        ("cap_center", 0, 6), ("workday_id", 6, 0)]


def test_learned_roles_read_written_features(spark, tables):
    """The sheets are worked through once; the roles come from what was written then."""
    from ledgerflow.operators.discovery import learned_roles

    found = learned_roles(read_table(spark, tables, "sheet_rows"))
    assert not [path for path in found.inputFiles() if "sheet_rows" in path]
