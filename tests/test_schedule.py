from datetime import timedelta

import pytest

from echopost import Policy
from echopost.policy import epoch_ms


def test_policy_rejects_negative_delay():
    with pytest.raises(ValueError, match="negative"):
        Policy(timedelta(seconds=-1))


def test_epoch_ms_assumes_utc_unless_offset_is_specified():
    assert epoch_ms("1970-01-01T00:01") == 60_000
    assert epoch_ms("1970-01-01T01:00:00.001+01:00") == 1
