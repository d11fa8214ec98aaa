"""A growing list of distinct words with their places."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class WordIndex:
    """Numbers words in the order in which they are first seen."""

    def __init__(self) -> None:
        self.words = pa.array([], pa.string())

    def places(self, distinct: pa.StringArray) -> tuple[np.ndarray, pa.StringArray]:
        """The place of each of some distinct words, and those that were new, in order of their places."""
        known = pc.index_in(distinct, value_set=self.words)
        new = distinct.filter(pc.is_null(known))
        places = pc.fill_null(known, -1).to_numpy(zero_copy_only=False).astype(np.int64)
        places[places < 0] = np.arange(len(self.words), len(self.words) + len(new))
        if len(new):
            self.words = pa.concat_arrays([self.words, new])
        return places, new
