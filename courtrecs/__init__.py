"""courtrecs: eviction-court records as Spark DataFrame jobs.

The library turns landed court web pages, the exported one-row-per-case
store, legacy workbook tabs and CSV backups into an enriched, de-duplicated
case table and weekly / monthly eviction statistics.

Layout:
    functions/  Column -> Column building blocks (history parsing, dates, flags)
    sources/    readers and writers (HTML table parse, CSV backups, tabs, snapshots)
    operators/  DataFrame -> DataFrame steps (extraction, enrichment, merge, rollups)
    plans/      named end-to-end jobs taking (spark, tables_dir)
    streaming/  incremental versions of the page jobs
"""

__all__ = ["session", "tables", "schemas"]
