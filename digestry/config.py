"""Fixed vocabulary of the request sheets and the digest text.

The header names, status values, thresholds and colours below are the values
the upstream spreadsheets and the established digest format use; matching
them exactly is what makes sheets score, rows filter and digests look right.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

# Status values that make a line part of a digest (exact, case-sensitive).
ON_ORDER = "On order"
RECEIVED = "Received"
TARGET_STATUSES: tuple[str, ...] = (ON_ORDER, RECEIVED)

# The two headers a data sheet must carry, in reporting order.
STATUS_HEADER = "ERF Sched Line Status"
REQUESTER_HEADER = "Entered by"
CRITICAL_HEADERS: tuple[str, ...] = (STATUS_HEADER, REQUESTER_HEADER)

# The 15 production headers, in their required order (scored after trimming).
PRODUCTION_HEADERS: tuple[str, ...] = (
    "Plnt", "Ship-To-Plant", "ERF Nr", "Item", "Entered by", "Material",
    "Material Description", "Unit", "ERF Itm Qty", "ERF Sched Line Status",
    "END", "PO Due Date", "Expeditor", "Expeditor Status", "Expeditor Remarks",
)

# The 17 headers of the diagnostic checker (scored untrimmed).
CHECKER_HEADERS: tuple[str, ...] = (
    "Plnt", "Ship-To-Plant", "ERF Nr", "Item", "Entered by", "Material",
    "Material Description", "Unit", "ERF Itm Qty", "Date Req.",
    "ERF Sched Line Status", "Due Date", "Expeditor", "Expeditor Status", "ETA",
    "Expeditor Remarks", "END",
)

# Item-table column <- source sheet header, in item-table order.
SOURCE_HEADERS: tuple[tuple[str, str], ...] = (
    ("request_id", "ERF Nr"),
    ("item_no", "Item"),
    ("plant", "Plnt"),
    ("ship_to_plant", "Ship-To-Plant"),
    ("requester", "Entered by"),
    ("material", "Material"),
    ("material_desc", "Material Description"),
    ("qty", "ERF Itm Qty"),
    ("unit", "Unit"),
    ("status", "ERF Sched Line Status"),
    ("end_value", "END"),
    ("po_due_date", "PO Due Date"),
    ("expeditor", "Expeditor"),
    ("expeditor_status", "Expeditor Status"),
    ("remarks", "Expeditor Remarks"),
    ("due_date", "Due Date"),
    ("date_requested", "Date Req."),
    ("eta", "ETA"),
)
ITEM_FIELDS: tuple[str, ...] = tuple(c for c, _ in SOURCE_HEADERS)

# Digest table: (item column, display label, truncation limit), in display order.
DISPLAY_COLUMNS: tuple[tuple[str, str, int], ...] = (
    ("request_id", "ERF Nr", 20),
    ("material", "Material", 50),
    ("material_desc", "Material Description", 50),
    ("qty", "ERF Itm Qty", 20),
    ("unit", "Unit", 20),
    ("status", "ERF Sched Line Status", 50),
    ("end_value", "END", 50),
    ("po_due_date", "Commit Date", 50),
    ("expeditor", "Expeditor", 50),
    ("expeditor_status", "Expeditor Status", 50),
    ("remarks", "Expeditor Remarks", 150),
)

# Cell texts that spreadsheet readers treat as missing.
NULL_MARKERS: tuple[str, ...] = (
    "", "N/A", "n/a", "NA", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>",
)

# Columns the diagnostic checker samples from suitable sheets.
CHECKER_SAMPLE_HEADERS: tuple[str, ...] = ("ERF Sched Line Status", "Entered by", "ERF Nr", "Material")

# Row background colours of the digest table.
ON_ORDER_COLOUR = "#FFF3CD"
RECEIVED_COLOUR = "#D4EDDA"
EVEN_ROW_COLOUR = "#f9f9f9"
ODD_ROW_COLOUR = "#ffffff"

# Pivot and summary sheet markers.
STRICT_PIVOT_PHRASES: tuple[str, ...] = (
    "column labels", "row labels", "count of", "sum of", "grand total",
)
LOOSE_PIVOT_MARKERS: tuple[str, ...] = (
    "Column Labels", "Row Labels", "Count of", "Sum of", "Grand Total", "Unnamed:", "nan",
)
STRICT_UNNAMED_SHARE = 0.7
STRICT_FIRST_ROW_NULL_SHARE = 0.8
LOOSE_UNNAMED_SHARE = 0.5
PIVOT_MIN_ROWS = 3
PIVOT_PROBE_ROWS = 5
PIVOT_PROBE_COLS = 5

# Limits of display texts.
PREVIEW_CHARS = 300
MATERIAL_LABEL_CHARS = 20
TOP_MATERIALS = 10
HISTOGRAM_MAX_BINS = 20
DEMO_REQUESTERS = 5
MAX_TESTERS = 3

# Text of generated rows.
UNMAPPED_STATUS = "Email Not Found"
UNMAPPED_ACTION = "Add to email mapping file or verify username"
TEMPLATE_STATUS = "NEEDS_EMAIL"
TEMPLATE_INSTRUCTIONS = "Please fill in Email column manually"
BOOTSTRAP_RESOLVED = "RESOLVED"
BOOTSTRAP_FAILED = "NEEDS_MANUAL_INPUT"
BOOTSTRAP_METHOD_OK = "Outlook Auto-Complete"
BOOTSTRAP_METHOD_FAILED = "Auto-Complete Failed"
LIVE_CONFIRMATION = "SEND LIVE"
DEFAULT_MAPPING_PREFIX = "mapping/"

# Queries are reproducible: unless a run time is given they stamp this one.
DEFAULT_RUN_TS = datetime(2026, 7, 1, 0, 0, 0)


@dataclass(frozen=True)
class DigestText:
    """Wording of the digest body; organisation-specific parts are parameters."""

    team_name: str = "Request Desk Team"
    organisation: str = "Purchasing Operations"
    contacts: tuple[str, ...] = (
        "request.desk@example.com (Request Desk)",
        "purchasing.help@example.com (Purchasing Help)",
    )
    notice: str = (
        "These digests are generated automatically from the purchasing export. "
        "For questions about this report, please contact:"
    )
    intro: str = "Here is the current status of the equipment requests you entered."
    table_intro: str = "Each line of your requests is listed below:"
    questions: str = (
        "If you have any questions about these items, reply to this message "
        "or contact your expeditor."
    )

