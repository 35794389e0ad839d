-- uses: numbered_adoption
SELECT * EXCLUDE (place) FROM numbered_adoption
