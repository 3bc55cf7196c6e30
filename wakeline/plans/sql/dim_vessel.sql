-- uses: keyed_reports
SELECT DISTINCT mmsi, imo, callsign, name, type_of_mobile, length, width, vessel_id FROM keyed_reports
