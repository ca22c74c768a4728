from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))
sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from rookery.session import build_session
    ckpt = tmp_path_factory.mktemp("checkpoints")
    session = build_session("local[*]", app_name="rookery-tests", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(ckpt),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return str(data_root / "odd")


GAME_DDL = (
    "event string, round_number int, group_number int, seq bigint, game_url string, "
    "uuid string, rules string, time_class string, rated boolean, white_username string, "
    "black_username string, white_rating bigint, black_rating bigint, white_result string, "
    "black_result string")


def make_game(**kw):
    """A valid rated blitz game White wins; keyword arguments override."""
    g = {"event": "E1", "round_number": 1, "group_number": 1, "seq": 1,
         "game_url": None, "uuid": None, "rules": "chess", "time_class": "blitz",
         "rated": True, "white_username": "alice", "black_username": "bob",
         "white_rating": 2500, "black_rating": 2500, "white_result": "win",
         "black_result": "resigned"}
    g.update(kw)
    if g["game_url"] is None and "game_url" not in kw:
        g["game_url"] = (f"g/{g['event']}/{g['round_number']}/{g['group_number']}/"
                         f"{g['white_username']}-{g['black_username']}-{g['seq']}")
    return g


def games_df(spark, rows):
    cols = [c.split()[0] for c in GAME_DDL.split(", ")]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], GAME_DDL)
