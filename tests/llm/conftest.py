import pytest
from odd_texts import ODD_TEXTS


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents with null ids and texts, repeated rows, and columns whose names clash with the operators' own."""
    rows = [(i, t, "mine", 7) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", "mine", 7), (4, "one", "mine", 7), (4, "one more", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, id int")
