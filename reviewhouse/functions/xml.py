"""XML review-log documents held in a string column.

Two readings of a ``<reviewlog><log>...</log>...</reviewlog>`` document:

* positional (``xpath``): one string array per field, listing the text of every matching element
  in document order; an empty or missing element adds nothing, so later values shift up. This is
  the reading the ``review_logs`` table is built from.
* per entry (``from_xml``): one struct per ``<log>`` element, so each entry's fields stay together.

Both are built-in JVM expressions: no Python runs per row. The positional arrays are normally
derived from the single ``from_xml`` parse (one streaming parse per document); the ``xpath``
form parses the document once per field and is kept as the canonical reading.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Child elements of reviewlog/log and the column names they are published under.
LOG_FIELDS = (
    ("logDate", "log_date_text"),
    ("device", "device"),
    ("location", "location"),
    ("os", "os"),
    ("ipAddress", "ip"),
    ("phoneNumber", "phone_number"),
)

LOG_ENTRY_SCHEMA = (
    "log array<struct<logDate: string, device: string, location: string, os: string, "
    "ipAddress: string, phoneNumber: string>>"
)


# For the positional reading, in which an entry may hold an element several times.
LOG_REPEATS_SCHEMA = LOG_ENTRY_SCHEMA.replace(": string", ": array<string>")


def xpath_texts(doc: Column, path: str) -> Column:
    """Array of the text nodes matched by ``path``; NULL for a NULL or empty document."""
    return F.xpath(doc, F.lit(path))



# A document whose root element is reviewlog, after an optional declaration, comments or blanks.
_REVIEWLOG_ROOT = "^(?:\\s|<\\?[^>]*\\?>|<!--(?s:.*?)-->)*<reviewlog[\\s/>]"


def extract_xml_fields(df, col: str, paths: dict[str, str]):
    """Add one string-array column per entry of ``paths`` (output name -> XPath of text nodes)."""
    return df.withColumns({out: xpath_texts(F.col(col), path) for out, path in paths.items()})


def log_field_arrays_xpath(doc: Column, root: str = "reviewlog", entry: str = "log") -> dict[str, Column]:
    """Positional field arrays by one ``xpath`` evaluation per field."""
    return {out: xpath_texts(doc, f"{root}/{entry}/{name}/text()") for name, out in LOG_FIELDS}


def log_entries_strict(doc: Column, schema: str = LOG_ENTRY_SCHEMA) -> Column:
    """Per-entry structs of a non-empty document; a malformed document fails the query."""
    return F.from_xml(doc, schema, {"ignoreSurroundingSpaces": "false", "mode": "FAILFAST"})["log"]


def entries_for_positions(doc: Column) -> Column:
    """Per-entry structs of arrays for the positional reading: NULL for a NULL or empty document, an empty
    array when there is no entry or the root is not reviewlog; malformed documents fail."""
    usable = doc.isNotNull() & (doc != "")
    entries = F.when(doc.rlike(_REVIEWLOG_ROOT), log_entries_strict(F.when(usable, doc), LOG_REPEATS_SCHEMA))
    empty = F.array().cast(LOG_REPEATS_SCHEMA.removeprefix("log "))
    return F.when(usable, F.coalesce(entries, empty))


def field_arrays_from_entries(entries: Column) -> dict[str, Column]:
    """Positional field arrays from per-entry structs: each field's non-empty texts in document order.

    Evaluate ``entries`` once into a column first (see :func:`entries_for_positions`), so the
    document is parsed a single time for all six fields.
    """
    def texts(name):
        picked = F.transform(entries, lambda e: F.filter(F.coalesce(e[name], F.array().cast("array<string>")),
                                                         lambda text: text.isNotNull() & (text != "")))
        return F.flatten(picked)

    return {out: texts(name) for name, out in LOG_FIELDS}


def log_entries(doc: Column) -> Column:
    """Array of per-entry structs (one per ``<log>``); NULL for NULL, empty or entry-less documents.

    Surrounding spaces are kept and entities decoded; an empty element reads as ``''``. Another root than
    reviewlog has no entries, and a malformed document fails, as in the positional reading.
    """
    return F.when(doc.rlike(_REVIEWLOG_ROOT), log_entries_strict(F.when(doc.isNotNull() & (doc != ""), doc)))
