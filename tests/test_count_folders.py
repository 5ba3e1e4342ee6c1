"""Reading count-file folders from their path."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from loglens.sources.count_files import count_folder_lines, number_lines, rejected_count_lines

FOLDERS = ("IP_Count_File", "Request_Count_File", "Agent_Count_File", "ReferrerHost_Count_File", "KeyWords_Count_File")


def test_rejected_lines_are_named_by_place_and_a_missing_folder_fails(spark, tmp_path):
    want = set()
    for folder in FOLDERS:
        (tmp_path / folder).mkdir()
        for part in range(2):
            lines = [f"key{n}\t{n}" if n % 7 else f"no count {n}" for n in range(1, 60 + part)]
            (tmp_path / folder / f"part-r-0000{part}").write_text("\n".join(lines) + "\n")
            want |= {(folder, f"part-r-0000{part}", n, line) for n, line in enumerate(lines, 1) if "\t" not in line}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")
    try:
        rejected = rejected_count_lines(number_lines(count_folder_lines(spark, str(tmp_path)))).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert {(r.report_dir, r.part_file, r.line_no, r.value) for r in rejected} == want
    with pytest.raises(AnalysisException):
        count_folder_lines(spark, str(tmp_path / "IP_Count_File"))
