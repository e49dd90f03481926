from library_fixtures import root, spark

__all__ = ["root", "spark"]
