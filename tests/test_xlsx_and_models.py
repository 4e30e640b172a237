"""The .xlsx parser on hand-built packages, and the two models.

Workbook contents below are made up for the tests.
"""

from __future__ import annotations

import io
import zipfile

from conftest import data_dir
from pyspark.sql import functions as F

from curata.plans import learning
from curata.plans.curation import Curation
from curata.sources.xlsx import column_index, parse_workbook, scan_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELS = "http://schemas.openxmlformats.org/package/2006/relationships"
DOC_RELS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _package(sheets_xml: list[tuple[str, str]], shared: list[str], date1904: bool = False, styles: str | None = None) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        pr = '<workbookPr date1904="1"/>' if date1904 else ""
        sheets = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (n, _) in enumerate(sheets_xml))
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{DOC_RELS}">{pr}<sheets>{sheets}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i + 1}" Type="x" Target="/xl/worksheets/s{i + 1}.xml"/>' for i in range(len(sheets_xml)))
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{RELS}">{rels}</Relationships>')
        sst = "".join(f"<si><t>{s}</t></si>" for s in shared[:-1]) + f"<si><r><t>{shared[-1][:2]}</t></r><r><t>{shared[-1][2:]}</t></r></si>"
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{sst}</sst>')
        if styles:
            z.writestr("xl/styles.xml", styles)
        for i, (_, body) in enumerate(sheets_xml):
            z.writestr(f"xl/worksheets/s{i + 1}.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>')
    return buf.getvalue()


STYLES = (
    f'<styleSheet xmlns="{MAIN}"><numFmts count="1"><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/></numFmts>'
    '<cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/></cellXfs></styleSheet>'
)


def test_column_index():
    assert [column_index(r) for r in ("A1", "Z9", "AA3", "AB12")] == [0, 25, 26, 27]


def test_parse_workbook_cells():
    body = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="inlineStr"><is><t xml:space="preserve"> padded, "q" </t></is></c></row>'
        '<row r="3"><c r="B3" t="s"><v>1</v></c><c r="D3" s="1"><v>45000</v></c><c r="E3" s="2"><v>1</v></c>'
        '<c r="F3" t="b"><v>1</v></c><c r="G3"><v>12.5</v></c></row>'
    )
    data = _package([(" Patient Data ", body)], ["id", "Ölaf"], styles=STYLES)
    rows = list(parse_workbook("w.xlsx", data))
    assert rows[0] == ("w.xlsx", " Patient Data ", 0, ["id", None, ' padded, "q" '])
    assert rows[1] == ("w.xlsx", " Patient Data ", 2, [None, "Ölaf", None, "2023-03-15", "1900-01-01", "TRUE", "12.5"])


def test_phonetic_hints_are_no_cell_text():
    body = (
        '<row r="1"><c r="A1" t="inlineStr"><is><r><t>Ka</t></r><r><t>to</t></r><rPh sb="0" eb="1"><t>hint</t></rPh></is></c></row>'
        '<row r="2"><c r="A2"><v>7</v></c></row>'
    )
    rows = list(parse_workbook("w.xlsx", _package([("S", body)], ["unused"], styles=STYLES)))
    assert rows == [("w.xlsx", "S", 0, ["Kato"]), ("w.xlsx", "S", 1, ["7"])]


def test_date_1904_system():
    body = '<row r="1"><c r="A1" s="1"><v>0</v></c></row>'
    rows = list(parse_workbook("w.xlsx", _package([("S", body)], ["a", "bc"], date1904=True, styles=STYLES)))
    assert rows[0][3] == ["1904-01-01"]


def test_scan_pads_rows_and_fills_gaps(spark, scratch_dir):
    body = '<row r="2"><c r="A2" t="s"><v>0</v></c></row><row r="4"><c r="C4" t="inlineStr"><is><t>x</t></is></c></row>'
    with open(f"{scratch_dir}/one.xlsx", "wb") as f:
        f.write(_package([("Lab Results", body)], ["a", "bc"]))
    got = scan_workbooks(spark, scratch_dir).orderBy("row_idx").collect()
    assert [(r.row_idx, r.cells) for r in got] == [
        (0, [None, None, None]),
        (1, ["a", None, None]),
        (2, [None, None, None]),
        (3, [None, None, "x"]),
    ]


def test_cancellation_model_scores_every_scheduled_visit(spark):
    fv = Curation.from_feeds(spark, data_dir("sf0.01")).fact_visit()
    scored = learning.cancellation_risk(fv)
    rows = fv.select("visit_status", "visit_date").collect()
    scheduled = sum(1 for r in rows if r.visit_date is not None and (r.visit_status or "").strip().lower() == "scheduled")
    assert scored.predictions.count() == scheduled
    assert scored.predictions.filter((F.col("cancel_risk") < 0) | (F.col("cancel_risk") > 1)).count() == 0
    assert 0.0 <= scored.held_out_metric <= 1.0


def test_code_suggestions_cover_unknown_codes(spark):
    fv = Curation.from_feeds(spark, data_dir("sf0.01")).fact_visit()
    scored = learning.code_suggestions(fv)
    assert scored.predictions.count() == fv.filter("NOT icd_valid_flag").count()
    valid = fv.filter("icd_valid_flag").select(F.col("icd_code").alias("suggested_code")).distinct()
    assert scored.predictions.join(valid, "suggested_code", "left_anti").count() == 0
    # Held-out accuracy is measured against the majority-code baseline; on
    # data whose codes do not depend on the reason text it stays near it.
    assert scored.held_out_metric >= 0.5 * scored.baseline_metric
