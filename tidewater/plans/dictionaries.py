"""Jobs over the raw lines of the country dictionary files (``dict_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.aggregates import seeded_fold_strings
from tidewater.plans.installs import DICTIONARY_SQL
from tidewater.sources.dictionary import dictionary_from_lines, parse_dictionary_lines
from tidewater.sources.tables import read_table


def dict_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dict_lines")


def load_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """The code-to-name dictionary: the latest entry per code wins, extra fields and
    lines without a separator are ignored, names are kept exactly."""
    return dictionary_from_lines(dict_lines(spark, folder))


LOAD_DICTIONARY_SQL = f"WITH {DICTIONARY_SQL} SELECT code, name FROM dict"


def names_folded_by_initial(spark: SparkSession, folder: str, seed: str = "#", sep: str = ",") -> DataFrame:
    """Seeded string fold of dictionary names keyed by the first character of the
    code: inside each file the seed followed by its names in line order, the files'
    parts joined by ``sep`` in path order."""
    entries = parse_dictionary_lines(dict_lines(spark, folder))
    return seeded_fold_strings(
        entries, F.substring("code", 1, 1), F.col("path"), F.col("line_no"), F.col("name"), seed, sep
    )


NAMES_FOLDED_BY_INITIAL_SQL = """
WITH dict_fields AS (
  SELECT path, line_no,
         CASE WHEN path LIKE '%.dat' THEN string_split(line, chr(9))
              WHEN path LIKE '%.conf' THEN string_split(line, ' ') END AS f
  FROM dict_lines),
entries AS (SELECT f[1] AS code, f[2] AS name, path, line_no FROM dict_fields WHERE len(f) >= 2 AND f[1] <> ''),
parts AS (SELECT substring(code, 1, 1) AS k, path, '#' || string_agg(name, '' ORDER BY line_no) AS part
          FROM entries GROUP BY 1, 2)
SELECT k, string_agg(part, ',' ORDER BY path) AS folded FROM parts GROUP BY k
"""
