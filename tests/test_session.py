"""Test that temporary directories are cleaned up and Spark session settings are restored."""

import subprocess
import sys
from pathlib import Path

import pytest

from timbrel.session import default_settings

SHARED_FOLDER_SCRIPT = """
import sys
from unittest.mock import Mock
from timbrel.session import shared_folder

context = Mock(master="local[1]", getCheckpointDir=lambda: None, setCheckpointDir=print)
settings = {"spark.checkpoint.dir": folder for folder in sys.argv[1:]}
shared_folder(Mock(sparkContext=context, conf=settings))
"""


def get_shared_folder_from_subprocess(*checkpoint_dirs: Path) -> Path:
    command = [sys.executable, "-c", SHARED_FOLDER_SCRIPT, *checkpoint_dirs]
    return Path(
        subprocess.check_output(
            command, cwd=Path(__file__).parents[1], text=True
        ).strip()
    )


def test_exit_removes_temp_dir_and_preserves_configured_dir(tmp_path):
    assert not get_shared_folder_from_subprocess().exists()
    assert get_shared_folder_from_subprocess(tmp_path) == tmp_path and tmp_path.exists()


def test_defaults_do_not_override_session_config_and_are_unset_on_error(
    spark, configure
):
    configure({"timbrel.test.chosen": "mine"})
    defaults = {"timbrel.test.chosen": "default", "timbrel.test.unset": "default"}
    with pytest.raises(InterruptedError), default_settings(spark, defaults):
        assert [spark.conf.get(key) for key in defaults] == ["mine", "default"]
        raise InterruptedError
    assert [spark.conf.get(key, None) for key in defaults] == ["mine", None]
