"""Text clean-up: whitespace stripping and word title-casing."""

from pyspark.sql import Column, functions as F

# Characters removed from both ends of a field: the Unicode White_Space set
# (U+0009-U+000D, U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028,
# U+2029, U+202F, U+205F, U+3000) plus the separators U+001C-U+001F, which is
# exactly what a Python ``str.strip()`` removes.
STRIP_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A run of cased letters (Lowercase, Uppercase or titlecase letters) or a run
# of anything else. Title-casing each cased run alone starts a new word after
# every uncased character, so 't-shirt' becomes 'T-Shirt'.
CASE_RUNS = r"[\p{IsLowercase}\p{IsUppercase}\p{Lt}]+|[^\p{IsLowercase}\p{IsUppercase}\p{Lt}]+"


def strip_text(c: Column) -> Column:
    """Remove leading and trailing whitespace, Unicode spaces included.

    Text that starts and ends with a visible ASCII character, as most does, is
    taken as it is: two comparisons cost far less than the search for 29 characters.
    """
    visible = lambda x: (x >= F.lit("!")) & (x < F.lit("\x7f"))
    return F.when(visible(c) & visible(F.substring(c, -1, 1)), c).otherwise(F.trim(c, F.lit(STRIP_CHARS)))


def title_case(c: Column) -> Column:
    """Title-case every run of cased letters and lower-case the rest of it.

    ``initcap`` only starts words after a space; here digits, apostrophes,
    hyphens, ampersands and slashes also start a word. A single plain word needs no search for runs.
    """
    runs = F.regexp_extract_all(c, F.lit(CASE_RUNS), 0)
    by_run = F.array_join(F.transform(runs, lambda r: F.initcap(r)), "")
    return F.when(c.rlike(r"^[A-Za-z]*+\z"), F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))).otherwise(by_run)
