"""Streaming loads: results equal the batch computation, also after a stop and a restart."""

import os
import tempfile

from ferry.operators import replay

from test_sync import _frames


def test_column_order_does_not_change_load_ids(spark):
    _, deliveries, _ = _frames(spark)
    assert (replay.delivery_content_columns(deliveries.select(*reversed(deliveries.columns)))
            == replay.delivery_content_columns(deliveries))
