"""Daily ERP pipeline: republish the review and pick sheets while preserving manual edits.

Users edit the published CSV files in place, so each run reads those files back before overwriting them. Until a
sheet is first published in this workspace, its review marks, notes and column titles come from the legacy sheets.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc_nulls_last,
    col,
    expr,
    get,
    lit,
    zeroifnull,
)

from cartwake.errors import InputError
from cartwake.notices import describe_rows
from cartwake.operators.columns import conform_to_schema, union_by_name
from cartwake.operators.grids import SHEET, rows_under_top_row
from cartwake.operators.ordered import sort_and_number
from cartwake.plans.warehouse.exports import FEED_PREFIXES
from cartwake.plans.warehouse.pick_sheets import OWN_TITLES, column_titles
from cartwake.plans.warehouse.picking import refresh_pick_sheet
from cartwake.plans.warehouse.review import publish_review
from cartwake.plans.warehouse.workbooks import (
    land_erp_workbooks,
    select_latest_workbooks,
    read_erp_workbooks,
)
from cartwake.rules import Rule, RuleSet
from cartwake.schemas import REPORT_NOTES, STRING_ARRAY, build_struct
from cartwake.session import materialize, run_concurrently
from cartwake.settings import DEFAULTS, Settings
from cartwake.sources.file_cells import read_cells
from cartwake.sources.folders import read_folder
from cartwake.workspace import Workspace

# The report name of each sheet, and the header mapping for the published review.
_REPORT_NAMES_BY_SHEET = {"review": "review", "pick": "pick_sheet"}
_REVIEW_HEADER_RULES = RuleSet(
    [Rule("source_document", "entry"), Rule("revision_completed", "note")]
)
_SHEET_ROW_KEY = [*SHEET, "row_no"]
_NOTE_FIELDS = [*REPORT_NOTES, *build_struct(more_notes=STRING_ARRAY)]


def sheet_notes(grid: DataFrame, review_header_rules: RuleSet) -> DataFrame:
    """Extract one note, verbatim, per non-empty data row of the `review` and `pick` sheets.

    Review sheets are parsed by header. Pick sheets are parsed by position: product, quantity, note, and `more_notes`.
    `note_id` numbers all notes in row order.
    """
    rows = grid.withColumn("cells", expr("transform(cells, cell -> nullif(cell, ''))"))
    rows = rows.withColumn(
        "width",
        expr("array_max(transform(cells, (cell, at) -> IF(cell IS NULL, 0, at + 1)))"),
    )
    rows = rows.filter("width > 0")
    review_notes = rows_under_top_row(
        rows.filter("sheet = 'review'"), ["entry", "note"], review_header_rules
    )
    pick_notes = rows.filter("sheet = 'pick' AND row_no > 1").selectExpr(
        "*",
        *(
            f"get(cells, {index}) AS {name}"
            for index, name in enumerate(("entry", "quantity", "note"))
        ),
        "IF(width > 3, slice(cells, 4, width - 3), NULL) AS more_notes",
    )
    notes = union_by_name(review_notes, pick_notes).select(
        *_SHEET_ROW_KEY, "sheet", "entry", "quantity", "note", "more_notes"
    )
    return sort_and_number(notes, _SHEET_ROW_KEY, "note_id").select(
        *_SHEET_ROW_KEY, *(field.name for field in _NOTE_FIELDS)
    )


def collect_notes(workspace: Workspace) -> DataFrame:
    """Write the notes from the `published_sheets` feed to the `sheet_notes` table, in the `report_notes` format."""
    notes = sheet_notes(
        workspace.feed("published_sheets"),
        workspace.header_rules.rule_set("header", "review"),
    )
    return workspace.table("sheet_notes").replace(notes)


def _read_last_published_sheet(workspace: Workspace, sheet: str) -> DataFrame | None:
    """Read a published sheet's cells, including manual edits. Return None if this workspace has not published it."""
    folder = workspace.report(_REPORT_NAMES_BY_SHEET[sheet]).folder()
    if folder is None:
        return None
    cells = read_cells(read_folder(workspace.spark, folder, numbered_by="name"))
    if read_errors := describe_rows(cells.unreadable()):
        raise InputError(
            f"the published {sheet} sheet cannot be read, so its notes would be lost: {read_errors}"
        )
    return cells.rows.withColumn("sheet", lit(sheet))


def _resolve_current_notes(
    published_grids: Mapping[str, DataFrame | None], fallback_notes: DataFrame
) -> DataFrame:
    """Return each sheet's notes from its last published version, or from `fallback_notes` if there is none."""
    note_dfs = (
        (
            fallback_notes.filter(col("sheet") == sheet)
            if grid is None
            else sheet_notes(grid, _REVIEW_HEADER_RULES)
        )
        for sheet, grid in published_grids.items()
    )
    return materialize(
        union_by_name(*(conform_to_schema(df, _NOTE_FIELDS) for df in note_dfs)),
        "notes",
    )


def _publish_pick_sheet(workspace: Workspace, titles: Sequence[str]) -> DataFrame:
    """Publish the refreshed pick sheet with user-defined `titles` from column C on. Extra note columns are untitled."""
    sheet = refresh_pick_sheet(workspace)
    (max_extra_notes,) = sheet.agg(zeroifnull(F.max(array_size("more_notes")))).first()
    titles = [*titles, *[""] * (max_extra_notes + 1 - len(titles))]
    extra_note_columns = (
        get("more_notes", index).alias(f"note_{index + 2}")
        for index in range(len(titles) - 1)
    )
    non_empty_rows = sheet.dropna("all", subset=["product", "note", "more_notes"])
    report_rows = non_empty_rows.orderBy(asc_nulls_last("note_id"), "product").select(
        "product", "quantity", "note", *extra_note_columns
    )
    workspace.report(_REPORT_NAMES_BY_SHEET["pick"]).publish(
        report_rows, [*OWN_TITLES, *titles]
    )
    return sheet


def republish_sheets(
    workspace: Workspace, fallback_notes: DataFrame, fallback_titles: Sequence[str] = ()
) -> list[DataFrame]:
    """Publish the review and the pick sheet from the workspace's ERP feeds, and return both.

    The notes and the pick sheet's column titles are snapshotted before either sheet is overwritten. Each sheet is
    replaced atomically together with its notes and titles, so an interrupted run never loses them.
    """
    grids = run_concurrently(
        workspace.spark,
        *(
            partial(_read_last_published_sheet, workspace, sheet)
            for sheet in _REPORT_NAMES_BY_SHEET
        ),
    )
    published_grids = dict(zip(_REPORT_NAMES_BY_SHEET, grids, strict=True))
    titles = (
        fallback_titles
        if published_grids["pick"] is None
        else column_titles(published_grids["pick"])
    )
    workspace_with_notes = workspace.with_feeds(
        report_notes=_resolve_current_notes(published_grids, fallback_notes)
    )
    return run_concurrently(
        workspace.spark,
        lambda: publish_review(workspace_with_notes),
        lambda: _publish_pick_sheet(workspace_with_notes, titles),
    )


def run_daily_erp_pipeline(
    workspace: Workspace, folder: str, subfolders: bool = False
) -> DataFrame:
    """Republish both sheets from the latest raw workbooks in `folder`, and return their rows with a `sheet` column.

    Raises if a feed has no workbook. If the latest workbook is rejected, it is reported with no fallback to an older
    one, which would reintroduce stale orders. With `subfolders`, each subfolder is treated as a separate drop folder.
    """
    listing = read_folder(workspace.spark, folder, subfolders=subfolders)
    files = materialize(
        select_latest_workbooks(listing, list(FEED_PREFIXES)), "workbooks"
    )
    feeds, notes, titles = run_concurrently(
        workspace.spark,
        lambda: read_erp_workbooks(workspace, files),
        lambda: collect_notes(workspace),
        lambda: column_titles(
            workspace.feed("published_sheets").filter("sheet = 'pick'")
        ),
    )
    review, picks = republish_sheets(
        workspace.with_feeds(export_files=files, **feeds), notes, titles
    )
    picks = picks.selectExpr(
        "note_id", "product", "double(quantity) AS pick_quantity", "note", "more_notes"
    )
    return union_by_name(
        review.selectExpr("'review' AS sheet", "*"),
        picks.selectExpr("'pick' AS sheet", "*"),
    )


def collect_sheet_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually entered marks and notes from the published review and pick sheets."""
    return collect_notes(Workspace.trial(spark, data_dir))


def erp_daily_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Republish the review and pick sheets from raw ERP workbooks, preserving manual edits."""
    workspace = Workspace.trial(spark, data_dir, settings)
    return run_daily_erp_pipeline(workspace, land_erp_workbooks(workspace))
