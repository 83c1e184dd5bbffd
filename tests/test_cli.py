import os

import pytest

from paddock.__main__ import build_parser, run
from tests.landing_rows import write_landing


def test_curate_and_present_commands(spark, tmp_dir):
    landing = write_landing(os.path.join(tmp_dir, "landing"))
    curated, presentation = os.path.join(tmp_dir, "curated"), os.path.join(tmp_dir, "presentation")
    assert dict(run(["curate", landing, curated], spark))["results"] == 9
    assert dict(run(["present", curated, presentation], spark)) == {
        "race_results": 7, "driver_standings": 3, "constructor_standings": 2}


def test_arguments_are_required():
    with pytest.raises(SystemExit):
        build_parser().parse_args(["curate", "only-one"])
