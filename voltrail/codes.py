"""Constants for the telemetry feed: statuses, metric codes and topic names."""

from dataclasses import dataclass

# Published vehicle statuses.
ONLINE = 1
OFFLINE = 2

# Topics on which status changes and minute sums are published.
STATUS_TOPIC = "ONLINE_OFFLINE"
SUMS_TOPIC = "stat_minute"


@dataclass(frozen=True)
class MetricCodes:
    """Metric codes for each quantity in the GB and BUS protocols. Codes are matched exactly."""

    gb_status: str = "GB_VEH_STATUS"
    gb_soc: str = "GB_VEH_SOC"
    gb_mileage: str = "GB_VEH_TOTAL_MILEAGE"
    bus_status: str = "BUS_ACC_STATUS"
    bus_soc: str = "BMS_SOC"
    bus_mileage: str = "BUS_TOTAL_MILEAGE"
    bus_temperature: str = "BMS_TEMPERATURE"

    @property
    def status(self) -> list[str]:
        return [self.gb_status, self.bus_status]

    @property
    def soc(self) -> list[str]:
        return [self.gb_soc, self.bus_soc]

    @property
    def mileage(self) -> list[str]:
        return [self.gb_mileage, self.bus_mileage]

    @property
    def summed(self) -> list[str]:
        """The metric codes included in windowed sums."""
        return self.soc + self.mileage


DEFAULT_CODES = MetricCodes()
