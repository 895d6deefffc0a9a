"""Keys carried by export file names and paths.

A layout-A export is named ``<session> Export for <first> <last> <unit>.csv``;
a recording that continues in a second file adds `` (2)`` before the extension.
Tokens are separated by single spaces, so a two-word session or a name with an
extra word does not fit and is rejected rather than given wrong keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Export file name: session, first name, last name, unit, optional second part, .csv in any case.
EXPORT_NAME_PATTERN = r"^([^ ]+) Export for ([^ ]+) ([^ ]+) ([^ ]+)( \(2\))?\.(?i:csv)$"
SECOND_PART_SUFFIX = r" \(2\)(\.(?i:csv))$"


# Characters whose case folding is more than their lower-case form.
CASE_FOLDS = {"ß": "ss", "ς": "σ"}


def decoded_path(uri: Column) -> Column:
    """A file URI as a plain path: percent-escapes decoded, a literal '+' kept."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def trimmed(text: Column) -> Column:
    """Text without outer white space of any kind."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def base_name(path: Column) -> Column:
    """The file name after the last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def folder_of(path: Column) -> Column:
    """The path up to and including its last '/', empty when there is none."""
    return F.regexp_extract(path, r"^(.*/)", 1)


def is_csv_name(name: Column) -> Column:
    return F.lower(name).endswith(".csv")


def export_name_fits(name: Column) -> Column:
    return F.coalesce(name.rlike(EXPORT_NAME_PATTERN), F.lit(False))


def landed_name_fits(name: Column) -> Column:
    """Whether a landed raw file is an export; continuation files (`` (2)``) aren't."""
    return export_name_fits(name) & ~name.rlike(SECOND_PART_SUFFIX)


def _token(name: Column, i: int) -> Column:
    return F.when(export_name_fits(name), F.regexp_extract(name, EXPORT_NAME_PATTERN, i))


def export_session(name: Column) -> Column:
    return _token(name, 1)


def export_athlete(name: Column) -> Column:
    return F.when(
        export_name_fits(name),
        F.concat_ws(" ", F.regexp_extract(name, EXPORT_NAME_PATTERN, 2),
                    F.regexp_extract(name, EXPORT_NAME_PATTERN, 3)),
    )


def export_unit(name: Column) -> Column:
    return _token(name, 4)


def export_part(name: Column) -> Column:
    """1 for the plain file, 2 for its continuation file."""
    return F.when(
        export_name_fits(name),
        F.when(F.regexp_extract(name, EXPORT_NAME_PATTERN, 5) != "", F.lit(2)).otherwise(F.lit(1)),
    ).cast("int")


def export_order_name(name: Column) -> Column:
    """The name without its ' (2)' part, so both parts of a recording sort together."""
    return F.regexp_replace(name, SECOND_PART_SUFFIX, "$1")


def first_space_token(name: Column) -> Column:
    return F.split(name, " ", 2).getItem(0)


def feed_file_session(name: Column) -> Column:
    """Session id of a feed file ``feed_<session id>_<YYYYMMDD>.csv``: the text between
    the first and second underscore; null for other names."""
    return F.when(
        name.startswith("feed_") & (F.size(F.split(name, "_")) >= 3),
        F.split(name, "_").getItem(1),
    )


def case_folded(text: Column) -> Column:
    """Text that is equal for texts which differ only in case."""
    folded = F.lower(text)
    for letter, fold in CASE_FOLDS.items():
        folded = F.replace(folded, F.lit(letter), F.lit(fold))
    return folded


def name_key(display_name: Column) -> Column:
    """A display name trimmed of outer white space and case-folded."""
    return case_folded(trimmed(display_name))
