"""Fixed schemas of the pipeline. No layer infers a schema."""

from __future__ import annotations

from pyspark.sql import types as T

KEY = ["device_id", "measured_at"]

# The 32 measurements every reading carries, in the order a meter sends them.
MEASUREMENTS = [
    "voltage_a", "voltage_b", "voltage_c",
    "voltage_ab", "voltage_bc", "voltage_ca",
    "current_a", "current_b", "current_c",
    "active_power_a", "active_power_b", "active_power_c", "threephase_active_power",
    "reactive_power_a", "reactive_power_b", "reactive_power_c", "threephase_reactive_power",
    "apparent_power_a", "apparent_power_b", "apparent_power_c", "threephase_apparent_power",
    "frequency_a", "frequency_b", "frequency_c",
    "power_factor_a", "power_factor_b", "power_factor_c",
    "temperature",
    "angle_a", "angle_b", "angle_c",
    "neutral_current",
]

READING_FIELDS = ["device_id", "measured_at", "mac_address", *MEASUREMENTS,
                  "timezone", "daylight_saving_time"]

# Bronze: the 37 fields of one raw JSON reading; the time is still text.
BRONZE_READING = T.StructType(
    [T.StructField("device_id", T.LongType()),
     T.StructField("measured_at", T.StringType()),
     T.StructField("mac_address", T.StringType())]
    + [T.StructField(m, T.DoubleType()) for m in MEASUREMENTS]
    + [T.StructField("timezone", T.IntegerType()),
       T.StructField("daylight_saving_time", T.IntegerType())]
)

# Silver: the same fields with a parsed time, the event date and the load time.
SILVER_READING = T.StructType(
    [T.StructField("device_id", T.LongType()),
     T.StructField("measured_at", T.TimestampType()),
     T.StructField("mac_address", T.StringType())]
    + [T.StructField(m, T.DoubleType()) for m in MEASUREMENTS]
    + [T.StructField("timezone", T.IntegerType()),
       T.StructField("daylight_saving_time", T.IntegerType()),
       T.StructField("measured_date", T.DateType()),
       T.StructField("_ingested_at", T.TimestampType())]
)

SILVER_COLUMNS = [f.name for f in SILVER_READING.fields]

# Silver layout: one folder per event date, readings hashed into buckets by device.
SILVER_BUCKETS = 8


def silver_ddl() -> str:
    """Column list of the Silver table in CREATE TABLE syntax."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SILVER_READING.fields)


# Heartbeats: the 33 fields of one raw JSON heartbeat.
HEARTBEAT_DDL = (
    "device_id bigint, measure_datetime timestamp, serial string, wifi_signal double, wifi_ssid string, "
    "wifi_bssid string, wifi_ip_address string, wifi_noise int, uptime bigint, mac_address string, product_id int, "
    "meter_tc_polarity int, meter_tc_ratio int, firmware_metrol_ver string, firmware_app_ver string, "
    "enable_meter_energy_interruptions boolean, enable_meter_instantaneous_values boolean, "
    "enable_meter_load_packets boolean, enable_meter_registers boolean, enable_meter_harmonics boolean, "
    "enable_meter_unified_load_packets boolean, enable_meter_recording_memory_last_register boolean, "
    "enable_meter_registers_aligned_recording_memory boolean, meter_recording_memory_channels string, "
    "meter_recording_memory_period int, meter_recording_memory_records int, "
    "full_sync_params struct<version:string,device_id:bigint,timestamp:string>, timezone string, zonename string, "
    "amqp_host string, bringup_at bigint, ntp_synced boolean, created_at timestamp")


# Device registry: 72 columns in registry (and CSV header) order, with types.
DEVICE_REGISTRY_DDL = (
    "id bigint, serial string, title string, product_id int, company_id int, mac_address string, "
    "status int, isVirtual int, server_access_key string, device_local_access_key string, "
    "gps_x string, gps_y string, state string, local string, profile_id bigint, card_profile_id bigint, "
    "owner_device_id bigint, connected_equipament string, installed_phase string, "
    "installation_local string, `group` string, phases_ordering string, code string, category string, "
    "softwareVer string, hardwareVer string, firmware_app_ver string, firmware_metrol_ver string, "
    "timezone int, olson_timezone string, language string, created_at timestamp, "
    "installation_date timestamp, commissioning_date timestamp, descommissioning_date timestamp, "
    "last_change timestamp, last_online timestamp, last_sync bigint, relay_state int, "
    "installation_state int, installation_status string, enable_bbd_home int, enable_bbd_pro int, "
    "enable_tseries_analytics int, enable_gd_production int, enable_advanced_monitoring int, "
    "send_data int, relacao_tp double, area_square_meters double, data_source string, "
    "pulse_multiplier double, data_unit string, data_type string, lora_deveui string, "
    "esp32_mac_address string, sigmais_deveui string, temperature_offset double, is_vulnerable boolean, "
    "is_critical boolean, brand string, reference_kwh string, reference_number_of_days string, "
    "generic_data boolean, comments string, extra_fields string, category_json string, "
    "generic_data_channels string, end_user_account string, end_user_password string, "
    "contrato_id bigint, water_level_config_id bigint, temperature_device_id bigint")

# Declared registry defaults for a new device; every other optional column is NULL.
DEVICE_DEFAULTS = {
    "status": 1, "isVirtual": 0, "installed_phase": "ABC", "phases_ordering": "ABC",
    "timezone": -3, "olson_timezone": "America/Sao_Paulo", "language": "pt-BR",
    "installation_state": 1, "installation_status": "em operacao",
    "enable_bbd_home": 1, "enable_bbd_pro": 0, "enable_tseries_analytics": 0,
    "enable_gd_production": 0, "enable_advanced_monitoring": 1, "send_data": 1,
    "relacao_tp": 1.0, "data_unit": "wh", "data_type": "ENERGY", "temperature_offset": 0.0,
    "is_vulnerable": False, "is_critical": False, "generic_data": False,
    "extra_fields": "{}", "category_json": "[]", "generic_data_channels": "[]",
}

# Title given to a device registered from its configuration alone.
DEVICE_TITLE_PREFIX = "Medidor "
