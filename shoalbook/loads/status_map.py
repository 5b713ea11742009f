"""Load the mapping from source status labels to status codes from the store."""

from collections.abc import Mapping

from shoalbook.functions.status import STATUS_MAP
from shoalbook.functions.text import match_key
from shoalbook.operators.rows import collect_config_rows
from shoalbook.sources.store import Store


def load_status_map(
    store: Store, default: Mapping[str, str] = STATUS_MAP
) -> dict[str, str]:
    """Return the ``status_map`` table deduplicated by match key, or ``default`` if it is absent."""
    if not store.has("status_map"):
        return dict(default)
    mapping_df = store.read("status_map").select("label", "status", match_key("label"))
    entries_by_key: dict[str, tuple[str, str]] = {}
    for label, status, key in collect_config_rows(
        mapping_df.orderBy("label"), "status_map"
    ):
        if (
            label is None
            or status is None
            or entries_by_key.setdefault(key, (label, status))[1] != status
        ):
            raise ValueError(
                f"The status map must give the label {label!r} exactly one code."
            )
    return dict(entries_by_key.values())
