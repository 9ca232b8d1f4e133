import pytest

pytest.register_assert_rewrite("tests.llm.brute_force")
