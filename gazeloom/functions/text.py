"""String expressions for parsing and normalizing names, paths and phrases in lab data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    substring_index,
    transform,
    trim,
    try_element_at,
    upper,
)

from gazeloom.functions.recode import recode

# Maps tokens in audio file names to spoken words. Tokens mapped to "" only distinguish
# recordings of the same phrase.
PHRASE_TOKENS = {
    "Whe": "Wheres ",
    "See": "See ",
    "Fin": "Find ",
    "the": "the ",
    "hi": "",
    "lo": "",
    "faci": "",
    "neut": "",
    "B": "",
    "V": "",
    "D": "",
}


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` removes only spaces."""
    return regexp_replace(text, r"(?U)\A\s+|\s+\z", "")


def first_match(text: Column | str, pattern: str) -> Column:
    """Return the first match of ``pattern``, or null if there is none."""
    return regexp_substr(text, lit(pattern))


def replace_first(text: Column | str, pattern: str, replacement: str = "") -> Column:
    """Replace only the first match of ``pattern``."""
    return regexp_replace(
        text, rf"(?s)\A(?<kept>.*?)(?:{pattern})", "${kept}" + replacement
    )


def replace_all(text: Column | str, rules: Column | str) -> Column:
    """Apply an array of literal replacements (``old_text`` to ``new_text``) in order.

    Rules with a null field are skipped. If the array is null, the text is returned unchanged.
    """

    def apply_rule(acc: Column, rule: Column) -> Column:
        return coalesce(replace(acc, rule["old_text"], rule["new_text"]), acc)

    return coalesce(aggregate(rules, text, apply_rule), text)


def split_part(text: Column | str, separator: str, index: int) -> Column:
    """Split on a regex and return the part at ``index`` (1 = first, -1 = last), null if absent."""
    return try_element_at(split(text, separator), lit(index))


def file_name(path: Column | str) -> Column:
    """Return the base name of a path."""
    return substring_index(path, "/", -1)


def file_stem(path: Column | str) -> Column:
    """Return the base name of a path without its final extension."""
    return regexp_replace(file_name(path), r"\.[^.]*\z", "")


def folder_name(path: Column | str) -> Column:
    """Return the parent directory's name, or null if there is none."""
    return split_part(path, "/", -2)


def folder_path(path: Column | str) -> Column:
    """Return the directory part of a path, including the trailing slash."""
    return regexp_extract(path, "(?s).*/", 0)


def extract_participant_code(path: Column | str) -> Column:
    """Extract the participant code from a file name: ``P12-AB-run2.log`` gives ``P12-AB``."""
    return array_join(F.slice(split(file_name(path), "[-.]"), 1, 2), "-")


def subject_code(lab_subject_id: Column | str) -> Column:
    """Normalize a subject id's case, surrounding spaces and zero padding."""
    return regexp_replace(
        upper(trim(lab_subject_id)), "(?<![^_])([0-9])(?![^_])", "0$1"
    )


def normalize_image_name(image: Column | str) -> Column:
    """Trim and lowercase an image name, returning null if it is blank."""
    return empty_to_null(lower(trim(image)))


def image_path(name: Column | str) -> Column:
    """Build the dataset-relative path for an image name."""
    return concat(lit("images/"), name, lit(".png"))


def object_name(image: Column | str) -> Column:
    """Extract the object name from an image name. Digits only distinguish image variants."""
    return trim(regexp_replace(lower(image), "[0-9]", ""))


def spoken_phrase(sound_stimulus: Column | str) -> Column:
    """Reconstruct the spoken phrase from the tokens in an audio file name."""
    tokens = split(sound_stimulus, "_")
    return array_join(
        transform(tokens, lambda token: recode(token, PHRASE_TOKENS, token)), ""
    )


def to_snake_case(header: Column | str, position: Column) -> Column:
    """Convert a raw header to a snake_case column name, using its position if it is blank."""
    words = lower(regexp_replace(header, "(?<=[a-z])(?=[A-Z])", "_"))
    name = btrim(regexp_replace(words, "[^a-z0-9]+", "_"), lit("_"))
    name = coalesce(empty_to_null(name), position.cast("string"))
    return regexp_replace(name, r"\A(?=[0-9])", "x")
