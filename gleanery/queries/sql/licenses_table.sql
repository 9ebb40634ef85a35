-- uses: staged
SELECT record_id, if(license <> '', license, 'unknown') AS license FROM staged
