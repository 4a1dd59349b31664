from datetime import datetime, timezone

import pandas as pd

from tripwire.sources.tables import GAME_EVENTS_SCHEMA


def ts(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def events_frame(spark, rows):
    """Event rows as (event_id, time, player, item, location, type, quantity, price)."""
    full = [r + (ts("2026-03-20 00:00:00"),) if len(r) == 8 else r for r in rows]
    full = [tuple(ts(v) if i in (1, 8) and isinstance(v, str) else v for i, v in enumerate(r)) for r in full]
    return spark.createDataFrame(full, GAME_EVENTS_SCHEMA)


def canonical(df: pd.DataFrame, digits: int = 6) -> pd.DataFrame:
    """Order-insensitive, type-tolerant form of a result for comparison."""
    df = df.copy()
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime64"):
            if getattr(df[c].dt, "tz", None) is not None:
                df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
        elif pd.api.types.is_numeric_dtype(df[c]) and not pd.api.types.is_bool_dtype(df[c]):
            df[c] = pd.to_numeric(df[c]).astype(float).map(
                lambda v: "nan" if v != v else f"{v:.{digits}g}")
    df = df.astype(str).replace("NaT", "None")
    return df.sort_values(list(df.columns)).reset_index(drop=True)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame) -> None:
    """Every value agrees, in any row order; fractions may differ in the tenth digit."""
    fractions = [c for c in got.columns if "float" in str(got[c].dtype) + str(expected[c].dtype)]
    rows = []
    for frame in (got, expected):
        exact = canonical(frame.drop(columns=fractions).assign(_at=range(len(frame))), 17)
        numbers = frame[fractions].astype(float).reset_index(drop=True)
        exact = exact.set_index(exact.pop("_at").astype(float).astype(int)).sort_index()
        whole = pd.concat([exact, numbers], axis=1)
        rows.append(whole.sort_values(list(whole.columns)).reset_index(drop=True))
    pd.testing.assert_frame_equal(*rows, check_dtype=False, rtol=1e-9, atol=1e-9)
