import pytest

from learnflow.sources.ip_ranges import read_ip_ranges
from tests.comparing import collect_sorted_rows


def test_reads_ip_ranges_from_text_file(spark, tmp_path):
    path = tmp_path / "ranges.txt"
    path.write_text("0.0.1.0|0.0.1.255|Arland|0|Łąka|0|Wire One\n\n", encoding="utf-8")
    assert collect_sorted_rows(read_ip_ranges(spark, str(path))) == [
        (256, 511, "Arland|0|Łąka|0|Wire One")
    ]


@pytest.mark.parametrize(
    "line", ["text", "0.0.0.2|0.0.0.1|0|0|0|0|0", "0.0.0.1|0.0.0.2|0|0"]
)
def test_invalid_ip_range_raises_value_error(spark, tmp_path, line):
    path = tmp_path / "ranges.txt"
    path.write_text(f"0.0.1.0|0.0.1.255|0|0|0|0|0\n{line}\n", encoding="utf-8")
    with pytest.raises(ValueError, match="no address range"):
        read_ip_ranges(spark, str(path))
