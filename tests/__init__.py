"""Test suite for tillcast."""

import pytest

pytest.register_assert_rewrite("tests.compare")
