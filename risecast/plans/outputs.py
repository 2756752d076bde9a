"""Output paths for the jobs."""

from dataclasses import dataclass


@dataclass(frozen=True)
class OutputPaths:
    """Paths under a single output root."""

    root: str

    @property
    def raw_store(self) -> str:
        return f"{self.root}/raw_store"

    @property
    def training_set(self) -> str:
        return f"{self.root}/training_set"

    @property
    def scoring_set(self) -> str:
        return f"{self.root}/scoring_set"

    @property
    def model(self) -> str:
        return f"{self.root}/model"

    @property
    def scores(self) -> str:
        """Path to all rows scored by the latest run, including non-signals."""
        return f"{self.root}/scores"

    @property
    def results(self) -> str:
        """Path to the published signals for all models and run dates."""
        return f"{self.root}/results"

    @property
    def progress(self) -> str:
        return f"{self.root}/progress"

    def rejects(self, kind: str) -> str:
        """Return the path to rejected records of the given kind and their rejection reasons."""
        return f"{self.root}/rejects/{kind}"
