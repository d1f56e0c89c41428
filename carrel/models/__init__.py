"""Reports that train predictive models on the source tables."""

from carrel.models import forecast, hold_risk, material_types

__all__ = ["forecast", "hold_risk", "material_types"]
