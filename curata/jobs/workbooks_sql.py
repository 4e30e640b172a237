"""Reference SQL (DuckDB dialect) for the workbook layout and routing jobs."""

from __future__ import annotations

from curata.jobs.core_sql import strip

SHEET_FORMAT_DETECT_SQL = """
SELECT workbook, sheet, CAST(max(len(cells)) AS INTEGER) AS width,
       max(len(cells)) = 1 AND bool_or(coalesce(contains(cells[1], ','), FALSE)) AS is_csv,
       CAST(greatest(count(*) FILTER (WHERE len(list_filter(cells, lambda x: x IS NOT NULL)) > 0) - 1, 0) AS BIGINT) AS data_rows
FROM sheet_cells GROUP BY workbook, sheet"""

SHEET_ROUTING_SQL = f"""
WITH names AS (SELECT DISTINCT workbook, sheet FROM sheet_cells),
books AS (SELECT DISTINCT workbook FROM sheet_cells),
req(required_sheet) AS (VALUES ('Patient Data'), ('Visit Data'), ('Lab Results'), ('Icd_reference'))
SELECT b.workbook, r.required_sheet, min(n.sheet) AS stored_name, min(n.sheet) IS NOT NULL AS present
FROM books b CROSS JOIN req r
LEFT JOIN names n ON n.workbook = b.workbook AND {strip('n.sheet')} = r.required_sheet
GROUP BY b.workbook, r.required_sheet"""
