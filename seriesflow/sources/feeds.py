"""Schemas and readers for the landed feeds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.sources.date_layouts import LAYOUTS
from seriesflow.sources.downloads import read_downloads
from seriesflow.sources.iso_codes import load_iso_countries
from seriesflow.sources.paths import SharedPath
from seriesflow.sources.text_files import read_csv

SCHEMAS = {
    "countries": """
        alpha2 string, alpha3 string, country_name string, continent string, of_interest boolean""",
    "regions": "region_code string, region_name string, alpha2 string, population_k double",
    "region_reports": """
        report_id bigint, received_at timestamp_ntz, region_code string, report_date date,
        ncumul_conf bigint, new_hosp bigint, current_hosp bigint, current_icu bigint,
        current_vent bigint, ncumul_deceased bigint, source_url string, remark string""",
    "lab_tests": """
        region_code string, replikation_dt timestamp_ntz, datum date, outcome_tests string,
        number_of_tests bigint""",
    "weekly_deaths": """
        region_code string, published_on date, jahr int, woche int, endend date, age_band string,
        anztf_hr bigint""",
    "country_days": """
        line_id bigint, feed_id bigint, iso_code string, continent string, location_name string,
        date_text string, total_cases bigint, total_deaths bigint, hosp_patients bigint,
        icu_patients bigint, new_tests bigint, people_vaccinated bigint, tests_units string,
        stringency_index double""",
    "tracker_responses": """
        response_id bigint, polled_at timestamp_ntz, feed_id bigint, priority int,
        mirror_host string, status int, body string""",
    "landed_files": """
        file_id bigint, fetched_at timestamp_ntz, kind string, region_code string, url string,
        payload binary""",
    "workbooks": """
        workbook_id bigint, fetched_at timestamp_ntz, kind string, region_code string,
        feed_id bigint, alpha2 string, payload binary""",
    "portal_pages": "page_id bigint, crawled_at timestamp_ntz, url string, html string",
    "graph_triples": "subject string, predicate string, obj string, lang string",
    "run_events": "entry_id bigint, site_id bigint, last_update_time timestamp_ntz, status string",
    "events": "event_id bigint, ts timestamp_ntz, event_type string, value double",
}

# Feeds with one row per downloaded file.
DOWNLOAD_FEEDS = {"landed_files", "workbooks", "tracker_responses", "portal_pages"}
# Source CSV headers that differ from the schema, and the ID columns missing from those files.
HEADER_RENAMES = {
    "region_reports": {
        "abbreviation_canton_and_fl": "region_code",
        "date": "report_date",
    },
    "country_days": {"location": "location_name", "date": "date_text"},
}
LINE_ID_COLUMNS = {"region_reports": "report_id", "country_days": "line_id"}
# Comma-separated list of CSV feeds that have no multiline fields.
SPLITTABLE_SETTING = "spark.seriesflow.csv.splittable"
# Comma-separated list of CSV feeds whose files are each small enough for a single task.
WHOLE_FILES_SETTING = "spark.seriesflow.csv.wholeFiles"
# Comma-separated list of date layouts accepted in CSV files.
DATE_LAYOUTS_SETTING = "spark.seriesflow.csv.dateLayouts"
FILE_EXTENSIONS = (".parquet", ".csv", "")


@dataclass(frozen=True)
class Feeds:
    """Reader for a directory of feeds stored as `<feed>.parquet` or `<feed>.csv`, one file or many.

    A download feed may also be a `<feed>` directory of raw files; see `read_downloads`.
    If there is no `countries` feed, the ISO 3166 codes are used as a fallback.
    """

    spark: SparkSession
    folder: str

    def locate(self, name: str) -> SharedPath | None:
        """Return the feed's file or directory, or None if it does not exist."""
        candidates = (
            SharedPath(self.spark, self.folder) / f"{name}{ext}"
            for ext in FILE_EXTENSIONS
        )
        return next((path for path in candidates if path.exists()), None)

    def has(self, name: str) -> bool:
        """Return whether the feed exists in any format."""
        return self.locate(name) is not None

    def setting(self, name: str) -> list[str]:
        """Parse a comma- or whitespace-separated Spark config value into a list."""
        return self.spark.conf.get(name, "").replace(",", " ").split()

    def read(self, name: str, all_columns: bool = False) -> DataFrame:
        """Read a feed's declared columns, plus any undeclared ones if `all_columns` is set."""
        spark = self.spark
        schema = SCHEMAS[name]
        root = SharedPath(self.spark, self.folder)
        if (parquet := root / f"{name}.parquet").exists():
            return (spark.read if all_columns else spark.read.schema(schema)).parquet(
                parquet.uri
            )
        if (csv := root / f"{name}.csv").exists():
            return read_csv(
                spark,
                csv.uri,
                schema,
                HEADER_RENAMES.get(name),
                LINE_ID_COLUMNS.get(name),
                multi_line=name not in self.setting(SPLITTABLE_SETTING),
                other_columns=all_columns,
                date_layouts=self.setting(DATE_LAYOUTS_SETTING) or LAYOUTS,
                whole_files=name in self.setting(WHOLE_FILES_SETTING),
            )
        if name in DOWNLOAD_FEEDS and (root / name).exists():
            return read_downloads(spark, (root / name).uri, schema)
        if name == "countries" and root.exists():
            return load_iso_countries(spark)
        raise FileNotFoundError(f"{self.folder} holds no feed {name}.")

    def files(self, kind: str) -> DataFrame:
        """Return the downloaded text files of the given kind."""
        return self.read("landed_files").filter(F.col("kind") == kind)

    def large_files(self, kind: str) -> DataFrame:
        """Like `files`, but return the `path` of raw files instead of loading their `payload`."""
        feed_path = self.locate("landed_files")
        if not feed_path or not feed_path.uri.endswith("landed_files"):
            return self.files(kind)
        files_df = read_downloads(
            self.spark, feed_path.uri, SCHEMAS["landed_files"], by_path=True
        )
        return files_df.filter(F.col("kind") == kind)

    def workbooks(self, kind: str) -> DataFrame:
        """Return the downloaded workbooks of the given kind."""
        return self.read("workbooks").filter(F.col("kind") == kind)
