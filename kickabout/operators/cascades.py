"""Deletes and key updates that follow the referential actions of declared foreign keys."""

from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from kickabout.operators.aggregates import union_all
from kickabout.operators.integrity import foreign_keys_among
from kickabout.operators.joins import semi_join_all, anti_join
from kickabout.operators.skew import join_skewed
from kickabout.sources.schema import ReferentialAction, ForeignKey, Table


class TableHierarchy:
    """A parent table and the child tables that reference it, each with its DataFrame.

    Changes cascade only one level, so cascading child tables must not be parents themselves.
    """

    def __init__(self, parent: Table, rows: Mapping[Table, DataFrame]):
        self._parent = parent
        self._rows = rows

    def delete(self, condition: Column) -> tuple[dict[str, DataFrame], DataFrame]:
        """Delete matching rows; return the changed tables by name and the rows blocked by RESTRICT."""
        key = self._parent.key
        matched = self._rows[self._parent].filter(condition)
        restricted_keys = self._pinned_keys(lambda fk: fk.on_delete)
        deleted_keys = anti_join(matched, key, restricted_keys).select(key)
        changed = self._carry(
            lambda fk: fk.on_delete,
            lambda df, key_col: anti_join(df, key_col, deleted_keys),
        )
        return changed, semi_join_all(matched, key, [restricted_keys])

    def movable(self) -> DataFrame:
        """Return the parent rows whose key is not blocked by ON UPDATE RESTRICT."""
        restricted_keys = self._pinned_keys(lambda fk: fk.on_update)
        return anti_join(self._rows[self._parent], self._parent.key, restricted_keys)

    def renumber(self, key_mapping: DataFrame) -> dict[str, DataFrame]:
        """Apply an (old, new) key mapping for ``movable`` rows and return the changed tables.

        The mapping is not applied transitively.
        """

        def remap(df: DataFrame, key_col: str) -> DataFrame:
            joined = join_skewed(df, key_mapping.toDF(key_col, "_new"), key_col)
            return joined.withColumn(key_col, coalesce("_new", key_col)).select(
                *df.columns
            )

        return self._carry(lambda fk: fk.on_update, remap)

    def _links(self) -> Iterator[tuple[Table, ForeignKey]]:
        for child, fk, parent in foreign_keys_among(list(self._rows)):
            if parent is self._parent:
                yield child, fk

    def _pinned_keys(
        self, get_action: Callable[[ForeignKey], ReferentialAction]
    ) -> DataFrame:
        key = self._parent.key
        restricted_key_dfs = [
            self._rows[child].select(col(fk.column).alias(key))
            for child, fk in self._links()
            if get_action(fk) is ReferentialAction.RESTRICT
        ]
        return union_all(
            restricted_key_dfs or [self._rows[self._parent].select(key).limit(0)]
        )

    def _carry(
        self,
        get_action: Callable[[ForeignKey], ReferentialAction],
        transform: Callable[[DataFrame, str], DataFrame],
    ) -> dict[str, DataFrame]:
        changed = {
            self._parent.name: transform(self._rows[self._parent], self._parent.key)
        }
        for child, fk in self._links():
            if get_action(fk) is ReferentialAction.CASCADE:
                child_df = changed.get(child.name, self._rows[child])
                changed[child.name] = transform(child_df, fk.column)
        return changed
