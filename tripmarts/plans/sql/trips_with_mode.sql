SELECT pickup_datetime, pu_location_id, mode FROM study_trips
