-- land_use_hierarchy_check: rows as computed from the typed tables (typed_tables.sql precedes this text).
SELECT * FROM (
  SELECT id, regio_key, datum_key, 'totale_oppervlakte' AS parent, totale_oppervlakte AS value, CAST(coalesce(totaal_verkeersterrein, 0) + coalesce(totaal_bebouwd_terrein, 0) + coalesce(totaal_semi_bebouwd_terrein, 0) + coalesce(totaal_recreatieterrein, 0) + coalesce(totaal_agrarisch_terrein, 0) + coalesce(totaal_bos_en_open_natuurlijk_terrein, 0) + coalesce(totaal_binnenwater, 0) + coalesce(totaal_buitenwater, 0) AS BIGINT) AS children_sum FROM land_fact
  UNION ALL SELECT id, regio_key, datum_key, 'totaal_verkeersterrein' AS parent, totaal_verkeersterrein AS value, CAST(coalesce(spoorterrein, 0) + coalesce(wegverkeersterrein, 0) + coalesce(vliegveld, 0) AS BIGINT) AS children_sum FROM land_fact
  UNION ALL SELECT id, regio_key, datum_key, 'totaal_bebouwd_terrein' AS parent, totaal_bebouwd_terrein AS value, CAST(coalesce(woonterrein, 0) + coalesce(terrein_voor_detailhandel_en_horeca, 0) + coalesce(terrein_voor_openbare_voorzieningen, 0) + coalesce(terrein_voor_sociaal_culturele_voorz, 0) + coalesce(bedrijventerrein, 0) AS BIGINT) AS children_sum FROM land_fact
  UNION ALL SELECT id, regio_key, datum_key, 'totaal_semi_bebouwd_terrein' AS parent, totaal_semi_bebouwd_terrein AS value, CAST(coalesce(stortplaats, 0) + coalesce(wrakkenopslagplaats, 0) + coalesce(begraafplaats, 0) + coalesce(delfstofwinplaats, 0) + coalesce(bouwterrein, 0) + coalesce(semi_verhard_overig_terrein, 0) AS BIGINT) AS children_sum FROM land_fact
  UNION ALL SELECT id, regio_key, datum_key, 'totaal_recreatieterrein' AS parent, totaal_recreatieterrein AS value, CAST(coalesce(park_en_plantsoen, 0) + coalesce(sportterrein, 0) + coalesce(volkstuin, 0) + coalesce(dagrecreatief_terrein, 0) + coalesce(verblijfsrecreatief_terrein, 0) AS BIGINT) AS children_sum FROM land_fact
  UNION ALL SELECT id, regio_key, datum_key, 'totaal_agrarisch_terrein' AS parent, totaal_agrarisch_terrein AS value, CAST(coalesce(terrein_voor_glastuinbouw, 0) + coalesce(overig_agrarisch_terrein, 0) AS BIGINT) AS children_sum FROM land_fact
  UNION ALL SELECT id, regio_key, datum_key, 'totaal_bos_en_open_natuurlijk_terrein' AS parent, totaal_bos_en_open_natuurlijk_terrein AS value, CAST(coalesce(bos, 0) + coalesce(open_droog_natuurlijk_terrein, 0) + coalesce(open_nat_natuurlijk_terrein, 0) AS BIGINT) AS children_sum FROM land_fact
  UNION ALL SELECT id, regio_key, datum_key, 'totaal_binnenwater' AS parent, totaal_binnenwater AS value, CAST(coalesce(ijsselmeer_markermeer, 0) + coalesce(afgesloten_zeearm, 0) + coalesce(rijn_en_maas, 0) + coalesce(randmeer, 0) + coalesce(spaarbekken, 0) + coalesce(recreatief_binnenwater, 0) + coalesce(binnenwater_voor_delfstofwinning, 0) + coalesce(vloei_en_of_slibveld, 0) + coalesce(overig_binnenwater, 0) AS BIGINT) AS children_sum FROM land_fact
  UNION ALL SELECT id, regio_key, datum_key, 'totaal_buitenwater' AS parent, totaal_buitenwater AS value, CAST(coalesce(waddenzee_eems_dollard, 0) + coalesce(oosterschelde, 0) + coalesce(westerschelde, 0) + coalesce(noordzee, 0) AS BIGINT) AS children_sum FROM land_fact) WHERE value IS NOT NULL AND value <> children_sum
