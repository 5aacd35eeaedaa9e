"""Monitor the volume of incoming score files and lines."""

from pyspark.sql import DataFrame

from markwise.operators import uploads
from markwise.sources.incremental import IncrementalTable
from markwise.sources.scratch import Scratch
from markwise.streaming.job import StreamingJob


class UploadMonitor(StreamingJob):
    """Maintains exact counts of files, lines and invalid lines per day and school, including past days."""

    def _counts(self) -> IncrementalTable:
        schema_ddl = "upload_day date, schoolid string, n_files bigint, n_lines bigint, n_unusable bigint"
        return self._table(
            "upload_counts",
            schema_ddl,
            key=uploads.DAY_SCHOOL_KEY,
            group=uploads.DAY_SCHOOL_KEY,
        )

    def absorb(self, batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        schema_ddl = "upload_day date, schoolid string, fileid bigint, word int, seen bigint, unusable bigint"
        bitmap_table = self._table(
            "seen_lines",
            schema_ddl,
            key=uploads.BITMAP_WORD_KEY,
            group=[*uploads.DAY_SCHOOL_KEY, "fileid"],
        )
        new_bitmaps = scratch.keep(
            uploads.build_line_bitmaps(batch_df, self.inputs["students"])
        )
        affected_groups = new_bitmaps.select(*uploads.DAY_SCHOOL_KEY).distinct()
        affected_files = new_bitmaps.select(*bitmap_table.group).distinct()
        bitmap_table.revise(
            affected_files,
            lambda stored_df: uploads.merge_bitmaps(stored_df.unionByName(new_bitmaps)),
        )
        self._counts().replace(
            uploads.compute_daily_counts(bitmap_table.read_groups(affected_groups)),
            affected_groups,
        )

    def result(self) -> DataFrame:
        return self._counts().read()
