"""Regular latitude-longitude grids."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import floor, pmod

from wakeline.functions.geo import Position, position


@dataclass(frozen=True)
class Grid:
    """A grid with cells indexed from the equator (`cell_y`) and the prime meridian (`cell_x`)."""

    cells_per_degree: int

    def index(self, degrees: Column) -> Column:
        """Return the row index for a latitude, or the column index for a longitude."""
        return floor(degrees * self.cells_per_degree).try_cast("int")

    def cell_columns(self) -> dict[str, Column]:
        """Return the `cell_y` and `cell_x` expressions for each row's position."""
        latitude, longitude = position()
        return {"cell_y": self.index(latitude), "cell_x": self.index(longitude)}

    def cell_id(self, point: Position) -> Column:
        """Return the ID of the cell containing `point`."""
        return self.pack(self.index(point.latitude), self.index(point.longitude))

    def pack(self, cell_y: Column, cell_x: Column) -> Column:
        """Encode cell indices as a non-negative ID that sorts by `cell_y`, then `cell_x`."""
        return (
            (cell_y.cast("long") + self._half_height) * self._stride
            + cell_x
            + self._half_width
        )

    def unpack(self, cell_id: Column) -> tuple[Column, Column]:
        """Decode a cell ID into `cell_y` and `cell_x`."""
        cell_y = floor(cell_id / self._stride) - self._half_height
        cell_x = cell_id % self._stride - self._half_width
        return cell_y.cast("int"), cell_x.cast("int")

    def centre(self, cell_id: Column) -> Position:
        """Return the centre of a cell."""
        return Position(
            *((index + 0.5) / self.cells_per_degree for index in self.unpack(cell_id))
        )

    def tile(self, cell_id: Column, tile_size: int) -> Column:
        """Return the ID of the square tile, `tile_size` cells wide, that contains a cell."""
        return self.pack(*(floor(index / tile_size) for index in self.unpack(cell_id)))

    def wrap(self, cell_x: Column) -> Column:
        """Wrap a column index into the longitude range [-180, 180)."""
        return pmod(cell_x + self._half_width, 2 * self._half_width) - self._half_width

    @property
    def _half_height(self) -> int:
        return 90 * self.cells_per_degree

    @property
    def _half_width(self) -> int:
        return 180 * self.cells_per_degree

    @property
    def _stride(self) -> int:
        return 2 * self._half_width + 1
