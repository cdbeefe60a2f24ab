"""Fixtures shared by all tests."""

import os
import shutil
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.awkward_tables import write_edge_case_tables
from touchline.plans import preprocessing, training
from touchline.plans.features import FEATURE_TABLE
from touchline.session import build_session
from touchline.sources.tables import read_table


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with daylight saving time to expose any time zone dependence.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_dir: Path) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def prepared_dir(
    spark: SparkSession, small_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Directory with the sample data's feature table, medians and matrices, plus CSV exports."""
    output_dir = str(tmp_path_factory.mktemp("prepared"))
    preprocessing.write_feature_table(spark, small_dir, output_dir, csv=True)
    preprocessing.write_matrices(spark, output_dir, output_dir, csv=True)
    return output_dir


@pytest.fixture(scope="session")
def matrices(spark: SparkSession, prepared_dir: str) -> DataFrame:
    return read_table(spark, prepared_dir, preprocessing.MATRICES_TABLE)


@pytest.fixture
def out_dir(prepared_dir: str, tmp_path: Path, monkeypatch: pytest.MonkeyPatch) -> str:
    """Output directory with the prepared tables, which jobs are patched to read, not rebuild."""

    def make_writer_stub(table: str):
        return lambda spark, _source_dir, output_dir, *_options: read_table(
            spark, output_dir, table
        )

    monkeypatch.setattr(
        preprocessing, "write_feature_table", make_writer_stub(FEATURE_TABLE)
    )
    monkeypatch.setattr(
        training, "write_feature_table", make_writer_stub(FEATURE_TABLE)
    )
    monkeypatch.setattr(
        preprocessing, "write_matrices", make_writer_stub(preprocessing.MATRICES_TABLE)
    )
    return str(shutil.copytree(prepared_dir, tmp_path / "out"))
