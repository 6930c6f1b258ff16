"""Country code lookups and the countries configured for charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.functions.text import ascii_upper
from seriesflow.workspace import new_shared_path

MAX_CODES_IN_MESSAGE = 100


class UnknownCountryError(ValueError):
    """Raised when alpha-2 codes are missing from the country lookup table.

    Input data can contain any number of unknown codes. In that case, all `n_codes` are stored in
    the Parquet table at `path`, and `codes` holds only the first ones.
    """

    def __init__(
        self, codes: Sequence[str], n_codes: int = 0, path: str | None = None
    ) -> None:
        self.codes = list(codes)
        self.n_codes = n_codes or len(codes)
        self.path = path
        count_suffix = (
            f" and {self.n_codes - len(codes)} more"
            if self.n_codes > len(codes)
            else ""
        )
        path_suffix = f"; all {self.n_codes} are listed in {path}" if path else ""
        super().__init__(
            f"Unknown country codes: {', '.join(map(repr, codes))}{count_suffix}{path_suffix}"
        )


def broadcast_code_lookup(countries: DataFrame) -> DataFrame:
    """Return the `alpha2` to `alpha3` lookup with a broadcast hint (at most 26 * 26 rows)."""
    return F.broadcast(countries.select("alpha2", "alpha3"))


def get_default_country_codes(countries: DataFrame) -> list[str]:
    """Return the sorted alpha-2 codes of the countries flagged `of_interest`."""
    return sorted(
        row.alpha2 for row in countries.filter("of_interest").select("alpha2").collect()
    )


def get_configured_countries(
    countries: DataFrame, codes: Sequence[str] | None = None
) -> DataFrame:
    """Return `alpha2` and the alpha-3 `countrycode` for `codes`, by default those `of_interest`.

    Raises `UnknownCountryError` if any of `codes` is missing from the lookup table.
    """
    if codes is None:
        selected_df = countries.filter("of_interest")
    else:
        requested = {code.upper() if code.isascii() else code for code in codes}
        selected_df = countries.filter(F.col("alpha2").isin(sorted(requested)))
        if unknown := requested - {
            row.alpha2 for row in selected_df.select("alpha2").collect()
        }:
            raise UnknownCountryError(sorted(unknown))
    return broadcast_code_lookup(selected_df).withColumnRenamed("alpha3", "countrycode")


def with_alpha3(
    df: DataFrame, code_col: str, countries: DataFrame, strict: bool = False
) -> DataFrame:
    """Add `alpha3` through a case-insensitive lookup of the alpha-2 codes in `code_col`.

    Unknown codes map to null, or raise `UnknownCountryError` if `strict` is set.
    """
    joined_df = (
        df.withColumn("_alpha2", ascii_upper(F.col(code_col)))
        .join(
            broadcast_code_lookup(countries).withColumnRenamed("alpha2", "_alpha2"),
            "_alpha2",
            "left",
        )
        .drop("_alpha2")
    )
    if strict:
        unmatched_df = (
            joined_df.filter(F.isnull("alpha3") & F.isnotnull(code_col))
            .select(code_col)
            .distinct()
        )
        path = new_shared_path(df.sparkSession, "unknown-codes")
        unmatched_df.write.parquet(path)
        saved_df = df.sparkSession.read.parquet(path)
        if sample := saved_df.orderBy(code_col).take(MAX_CODES_IN_MESSAGE):
            raise UnknownCountryError(
                [row[code_col] for row in sample], saved_df.count(), path
            )
    return joined_df
