"""Preprocessed inputs shared across jobs."""

from functools import cached_property

from pyspark.sql import DataFrame

from paceline.sources.tables import InputTables
from paceline.transforms.activities import (
    ROUTING_INPUTS,
    impute_temperatures,
    get_current_activities,
    get_latest_uploads,
    normalize_activities,
    route,
)
from paceline.transforms.calendar import build_calendar, with_stored_load
from paceline.transforms.efforts import work_blocks
from paceline.transforms.features import assemble_features
from paceline.transforms.labels import all_labels, deduplicate_blocks, label_blocks


class Inputs(InputTables):
    """The tables in a data directory, plus lazily preprocessed views of them."""

    @cached_property
    def activities(self) -> DataFrame:
        """Each activity's current upload, normalized, with its stored load as `etrimp`."""
        return with_stored_load(get_current_activities(self.uploads, self.sports))

    @cached_property
    def routed(self) -> DataFrame:
        """Each activity with its scoring route and applicable thresholds."""
        return route(self.activities.select(*ROUTING_INPUTS))

    @cached_property
    def labelled_blocks(self) -> DataFrame:
        """Deduplicated stored blocks with their labels and efficiency factors."""
        if (detected := self.stored_instead("ride_blocks", "intervals")) is not None:
            return detected
        return label_blocks(deduplicate_blocks(self.ride_blocks), self.rules)

    @cached_property
    def efforts(self) -> DataFrame:
        """Deduplicated work blocks. Duplicates are exact, so the filter can be pushed down."""
        return deduplicate_blocks(work_blocks(self.ride_blocks))

    @cached_property
    def labelled_efforts(self) -> DataFrame:
        """The `efforts` with their labels and efficiency factors."""
        return label_blocks(self.efforts, self.rules)

    @cached_property
    def labels(self) -> list[str]:
        """All possible block labels."""
        return all_labels(self.rules)

    @cached_property
    def calendar(self) -> DataFrame:
        """The training calendar from all uploads, or from stored scores in an output directory."""
        if (scored := self.stored_instead("activities_raw", "activities")) is not None:
            return build_calendar(scored)
        return self.calendar_of(self.uploads)

    @cached_property
    def features(self) -> DataFrame:
        """The daily feature table built from all uploads and stored blocks."""
        return assemble_features(self.calendar, self.labelled_blocks, self.labels)

    def with_temperatures(self, activities: DataFrame) -> DataFrame:
        """Impute activity temperatures using this directory's settings."""
        return impute_temperatures(activities, self.sports, self.month_temperatures)

    def loads_of(self, uploads: DataFrame) -> DataFrame:
        """Prepare uploads for the calendar by adding category, temperature and load."""
        return with_stored_load(
            self.with_temperatures(normalize_activities(uploads, self.sports))
        )

    def calendar_of(self, uploads: DataFrame) -> DataFrame:
        """Build the training calendar from only the given uploads."""
        return build_calendar(self.loads_of(get_latest_uploads(uploads)))
