from tests.conftest import spark  # the shared session

__all__ = ["spark"]
