"""The command line writes a job's result and refuses to write over its inputs."""

from __future__ import annotations

import pytest

from salesledger.__main__ import main
from salesledger.plans.storage import OverlappingPathError


def test_job_command_refuses_the_input_folder(data_dir):
    root = f"{data_dir}/sf0.001"
    with pytest.raises(OverlappingPathError):
        main(["job", "country_sales", "--input", root, "--output", root])
