"""Values the jobs must agree on with the stored data and the reports."""

# Provenance labels written by the two extractors.
POSITION_SOURCE = "open_notify_iss"
FEED_SOURCE = "nasa_neows"

# Feed names used in every per-feed output.
POSITIONS = "positions"
APPROACHES = "approaches"

# Mean Earth-Moon distance used to express miss distances in lunar distances (km).
LUNAR_DISTANCE_KM = 384400

# Hazard labels of the nearest-approach report: yes, no.
HAZARD_YES = "SIM"
HAZARD_NO = "NÃO"

# Byte limits of the stored text columns.
POSITION_TEXT_LIMITS = {"message": 50, "source": 50, "ingestion_ts": 30}
APPROACH_TEXT_LIMITS = {"neo_id": 20, "nome": 200, "data_aproximacao": 50, "ingestion_ts": 30}

# Stored decimal types.
COORDINATE_TYPE = "decimal(10,6)"
DIAMETER_TYPE = "decimal(12,6)"
SPEED_TYPE = "decimal(12,6)"
DISTANCE_TYPE = "decimal(20,3)"
MAGNITUDE_TYPE = "decimal(8,3)"

# Days after the run date that one feed request covers (start + 7, both inclusive: 8 dates).
FEED_WINDOW_DAYS = 7

# Earth radius for great-circle distances (km).
EARTH_RADIUS_KM = 6371.0

# Names of the five fixed reports, in the order they run.
REPORT_NAMES = (
    "q1_iss_por_hora",
    "q2_neo_mais_proximos",
    "q3_distancia_mensal_neo",
    "q4_iss_por_quadrante",
    "q5_ranking_neos_perigosos",
)

# Header of the clean extracts, in the column order the stored tables were loaded from.
POSITION_CSV_HEADER = (
    "TIMESTAMP_UNIX", "LATITUDE", "LONGITUDE", "MESSAGE", "INGESTION_TS", "SOURCE",
    "TIMESTAMP_UTC", "HORA_UTC", "QUADRANTE",
)
APPROACH_CSV_HEADER = (
    "NEO_ID", "NOME", "DATA_REFERENCIA", "DATA_APROXIMACAO", "DIAMETRO_KM_AVG",
    "VELOCIDADE_KMS", "DISTANCIA_KM", "IS_PERIGOSO", "MAGNITUDE", "INGESTION_TS", "SOURCE",
)
