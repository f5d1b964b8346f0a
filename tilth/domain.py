"""Domain constants: the labels, codes and reference values used by the reports."""

from typing import NamedTuple


class YearSpan(NamedTuple):
    """An inclusive range of calendar years."""

    first: int
    last: int

    @property
    def years(self) -> range:
        """All years in the span, in ascending order."""
        return range(self.first, self.last + 1)


# Years covered by the maps, and years included in the cost-share comparison.
MAPPED_YEARS = YearSpan(2005, 2018)
COMPARED_YEARS = YearSpan(2012, 2017)

# The state covered by the district exports, and its cropland in acres.
STATE = "IA"
STATE_CROPLAND_ACRES = 24_140_000

# Hydrologic unit code (HUC) length at each level. Each code is prefixed by its parent's code.
REGION_DIGITS = 2
SUBREGION_DIGITS = 4
BASIN_DIGITS = 6
WATERSHED_DIGITS = 8
SUBWATERSHED_DIGITS = 12

# Crop labels. The reports count small grain as "Other"; the model input uses corn and beans.
CORN = "Corn"
BEAN = "Bean"
SMALL_GRAIN = "Small Grain"
OTHER_CROP = "Other"
CROPS = (CORN, BEAN, SMALL_GRAIN, OTHER_CROP)
MODEL_CROPS = (CORN, BEAN)

# Winter-cover label for cover crops. Also matched as a substring of cost-share practice names.
COVER_CROP = "Cover Crop"

# The three reporting tillage classes, from least to most residue, keyed by short name.
CONVENTIONAL = "Conventional Tillage (<15% Residue)"
REDUCED = "Reduced Tillage (15-30% Residue)"
CONSERVATION = "Conservation Tillage (>30% Residue)"
RESIDUE_CLASSES = {
    "conventional": CONVENTIONAL,
    "reduced": REDUCED,
    "conservation": CONSERVATION,
}

# The two source labels for over 30% residue, and the substrings used to match them. The reports
# require the percent sign; the model input does not.
MULCH_TILL = "Reduced Tillage (30-50% Residue)"
NO_TILL = "No Till (>50% Residue)"
CONSERVATION_MARKER = "50%"
HIGH_RESIDUE_MARKER = "50"

# The two mapped practices, and the filename substrings that identify their watershed exports.
COVER = "cover"
TILLAGE = "tillage"
EXPORT_FILENAME_MARKERS = {COVER: "CoverCrop_Full", TILLAGE: "Tillage_Full"}

# Null marker used in CSV files.
MISSING_TEXT = "NA"
