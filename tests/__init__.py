"""Tests for the library. Sample datasets are read from the folder set in ``TEST_DATA_DIR``."""

import pytest

pytest.register_assert_rewrite("tests.support")
