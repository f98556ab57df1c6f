-- land_use_as_of: rows as computed from the typed tables (typed_tables.sql precedes this text).
, asof_chosen AS (
  SELECT page_id FROM (
    SELECT page_id, row_number() OVER (PARTITION BY dataset, skip ORDER BY fetched_at DESC, page_id ASC) AS rn
    FROM feed_pages WHERE entity = 'TypedDataSet' AND http_status = 200 AND fetched_at <= TIMESTAMPTZ '2024-01-12 00:00:00+00')
  WHERE rn = 1
), asof_stage AS (
  SELECT page_id, fetched_at, entry_no, nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:ID(?:\s[^>]*[^/])?>([^<]*)</d:ID>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS id, nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:RegioS(?:\s[^>]*[^/])?>([^<]*)</d:RegioS>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS regio_key, nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Perioden(?:\s[^>]*[^/])?>([^<]*)</d:Perioden>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS datum_key,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:TotaleOppervlakte_1(?:\s[^>]*[^/])?>([^<]*)</d:TotaleOppervlakte_1>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS totale_oppervlakte,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:TotaalVerkeersterrein_2(?:\s[^>]*[^/])?>([^<]*)</d:TotaalVerkeersterrein_2>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS totaal_verkeersterrein,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Spoorterrein_3(?:\s[^>]*[^/])?>([^<]*)</d:Spoorterrein_3>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS spoorterrein,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Wegverkeersterrein_4(?:\s[^>]*[^/])?>([^<]*)</d:Wegverkeersterrein_4>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS wegverkeersterrein,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Vliegveld_5(?:\s[^>]*[^/])?>([^<]*)</d:Vliegveld_5>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS vliegveld,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:TotaalBebouwdTerrein_6(?:\s[^>]*[^/])?>([^<]*)</d:TotaalBebouwdTerrein_6>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS totaal_bebouwd_terrein,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Woonterrein_7(?:\s[^>]*[^/])?>([^<]*)</d:Woonterrein_7>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS woonterrein,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:TerreinVoorDetailhandelEnHoreca_8(?:\s[^>]*[^/])?>([^<]*)</d:TerreinVoorDetailhandelEnHoreca_8>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS terrein_voor_detailhandel_en_horeca,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:TerreinVoorOpenbareVoorzieningen_9(?:\s[^>]*[^/])?>([^<]*)</d:TerreinVoorOpenbareVoorzieningen_9>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS terrein_voor_openbare_voorzieningen,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:TerreinVoorSociaalCultureleVoorz_10(?:\s[^>]*[^/])?>([^<]*)</d:TerreinVoorSociaalCultureleVoorz_10>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS terrein_voor_sociaal_culturele_voorz,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Bedrijventerrein_11(?:\s[^>]*[^/])?>([^<]*)</d:Bedrijventerrein_11>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS bedrijventerrein,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:TotaalSemiBebouwdTerrein_12(?:\s[^>]*[^/])?>([^<]*)</d:TotaalSemiBebouwdTerrein_12>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS totaal_semi_bebouwd_terrein,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Stortplaats_13(?:\s[^>]*[^/])?>([^<]*)</d:Stortplaats_13>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS stortplaats,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Wrakkenopslagplaats_14(?:\s[^>]*[^/])?>([^<]*)</d:Wrakkenopslagplaats_14>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS wrakkenopslagplaats,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Begraafplaats_15(?:\s[^>]*[^/])?>([^<]*)</d:Begraafplaats_15>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS begraafplaats,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Delfstofwinplaats_16(?:\s[^>]*[^/])?>([^<]*)</d:Delfstofwinplaats_16>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS delfstofwinplaats,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Bouwterrein_17(?:\s[^>]*[^/])?>([^<]*)</d:Bouwterrein_17>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS bouwterrein,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:SemiVerhardOverigTerrein_18(?:\s[^>]*[^/])?>([^<]*)</d:SemiVerhardOverigTerrein_18>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS semi_verhard_overig_terrein,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:TotaalRecreatieterrein_19(?:\s[^>]*[^/])?>([^<]*)</d:TotaalRecreatieterrein_19>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS totaal_recreatieterrein,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:ParkEnPlantsoen_20(?:\s[^>]*[^/])?>([^<]*)</d:ParkEnPlantsoen_20>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS park_en_plantsoen,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Sportterrein_21(?:\s[^>]*[^/])?>([^<]*)</d:Sportterrein_21>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS sportterrein,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Volkstuin_22(?:\s[^>]*[^/])?>([^<]*)</d:Volkstuin_22>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS volkstuin,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:DagrecreatiefTerrein_23(?:\s[^>]*[^/])?>([^<]*)</d:DagrecreatiefTerrein_23>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS dagrecreatief_terrein,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:VerblijfsrecreatiefTerrein_24(?:\s[^>]*[^/])?>([^<]*)</d:VerblijfsrecreatiefTerrein_24>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS verblijfsrecreatief_terrein,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:TotaalAgrarischTerrein_25(?:\s[^>]*[^/])?>([^<]*)</d:TotaalAgrarischTerrein_25>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS totaal_agrarisch_terrein,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:TerreinVoorGlastuinbouw_26(?:\s[^>]*[^/])?>([^<]*)</d:TerreinVoorGlastuinbouw_26>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS terrein_voor_glastuinbouw,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:OverigAgrarischTerrein_27(?:\s[^>]*[^/])?>([^<]*)</d:OverigAgrarischTerrein_27>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS overig_agrarisch_terrein,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:TotaalBosEnOpenNatuurlijkTerrein_28(?:\s[^>]*[^/])?>([^<]*)</d:TotaalBosEnOpenNatuurlijkTerrein_28>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS totaal_bos_en_open_natuurlijk_terrein,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Bos_29(?:\s[^>]*[^/])?>([^<]*)</d:Bos_29>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS bos,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:OpenDroogNatuurlijkTerrein_30(?:\s[^>]*[^/])?>([^<]*)</d:OpenDroogNatuurlijkTerrein_30>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS open_droog_natuurlijk_terrein,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:OpenNatNatuurlijkTerrein_31(?:\s[^>]*[^/])?>([^<]*)</d:OpenNatNatuurlijkTerrein_31>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS open_nat_natuurlijk_terrein,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:TotaalBinnenwater_32(?:\s[^>]*[^/])?>([^<]*)</d:TotaalBinnenwater_32>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS totaal_binnenwater,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:IJsselmeerMarkermeer_33(?:\s[^>]*[^/])?>([^<]*)</d:IJsselmeerMarkermeer_33>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS ijsselmeer_markermeer,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:AfgeslotenZeearm_34(?:\s[^>]*[^/])?>([^<]*)</d:AfgeslotenZeearm_34>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS afgesloten_zeearm,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:RijnEnMaas_35(?:\s[^>]*[^/])?>([^<]*)</d:RijnEnMaas_35>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS rijn_en_maas,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Randmeer_36(?:\s[^>]*[^/])?>([^<]*)</d:Randmeer_36>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS randmeer,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Spaarbekken_37(?:\s[^>]*[^/])?>([^<]*)</d:Spaarbekken_37>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS spaarbekken,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:RecreatiefBinnenwater_38(?:\s[^>]*[^/])?>([^<]*)</d:RecreatiefBinnenwater_38>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS recreatief_binnenwater,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:BinnenwaterVoorDelfstofwinning_39(?:\s[^>]*[^/])?>([^<]*)</d:BinnenwaterVoorDelfstofwinning_39>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS binnenwater_voor_delfstofwinning,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:VloeiEnOfSlibveld_40(?:\s[^>]*[^/])?>([^<]*)</d:VloeiEnOfSlibveld_40>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS vloei_en_of_slibveld,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:OverigBinnenwater_41(?:\s[^>]*[^/])?>([^<]*)</d:OverigBinnenwater_41>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS overig_binnenwater,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:TotaalBuitenwater_42(?:\s[^>]*[^/])?>([^<]*)</d:TotaalBuitenwater_42>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS totaal_buitenwater,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:WaddenzeeEemsDollard_43(?:\s[^>]*[^/])?>([^<]*)</d:WaddenzeeEemsDollard_43>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS waddenzee_eems_dollard,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Oosterschelde_44(?:\s[^>]*[^/])?>([^<]*)</d:Oosterschelde_44>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS oosterschelde,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Westerschelde_45(?:\s[^>]*[^/])?>([^<]*)</d:Westerschelde_45>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS westerschelde,
    nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Noordzee_46(?:\s[^>]*[^/])?>([^<]*)</d:Noordzee_46>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS noordzee
  FROM entry_props WHERE entity = 'TypedDataSet' AND page_id IN (SELECT page_id FROM asof_chosen)
)
SELECT id, regio_key, datum_key, totale_oppervlakte, totaal_verkeersterrein, spoorterrein, wegverkeersterrein, vliegveld, totaal_bebouwd_terrein, woonterrein, terrein_voor_detailhandel_en_horeca, terrein_voor_openbare_voorzieningen, terrein_voor_sociaal_culturele_voorz, bedrijventerrein, totaal_semi_bebouwd_terrein, stortplaats, wrakkenopslagplaats, begraafplaats, delfstofwinplaats, bouwterrein, semi_verhard_overig_terrein, totaal_recreatieterrein, park_en_plantsoen, sportterrein, volkstuin, dagrecreatief_terrein, verblijfsrecreatief_terrein, totaal_agrarisch_terrein, terrein_voor_glastuinbouw, overig_agrarisch_terrein, totaal_bos_en_open_natuurlijk_terrein, bos, open_droog_natuurlijk_terrein, open_nat_natuurlijk_terrein, totaal_binnenwater, ijsselmeer_markermeer, afgesloten_zeearm, rijn_en_maas, randmeer, spaarbekken, recreatief_binnenwater, binnenwater_voor_delfstofwinning, vloei_en_of_slibveld, overig_binnenwater, totaal_buitenwater, waddenzee_eems_dollard, oosterschelde, westerschelde, noordzee FROM (
  SELECT CAST(trim(id) AS BIGINT) AS id, regio_key, datum_key, CAST(trim(totale_oppervlakte) AS BIGINT) AS totale_oppervlakte,
    CAST(trim(totaal_verkeersterrein) AS BIGINT) AS totaal_verkeersterrein,
    CAST(trim(spoorterrein) AS BIGINT) AS spoorterrein,
    CAST(trim(wegverkeersterrein) AS BIGINT) AS wegverkeersterrein,
    CAST(trim(vliegveld) AS BIGINT) AS vliegveld,
    CAST(trim(totaal_bebouwd_terrein) AS BIGINT) AS totaal_bebouwd_terrein,
    CAST(trim(woonterrein) AS BIGINT) AS woonterrein,
    CAST(trim(terrein_voor_detailhandel_en_horeca) AS BIGINT) AS terrein_voor_detailhandel_en_horeca,
    CAST(trim(terrein_voor_openbare_voorzieningen) AS BIGINT) AS terrein_voor_openbare_voorzieningen,
    CAST(trim(terrein_voor_sociaal_culturele_voorz) AS BIGINT) AS terrein_voor_sociaal_culturele_voorz,
    CAST(trim(bedrijventerrein) AS BIGINT) AS bedrijventerrein,
    CAST(trim(totaal_semi_bebouwd_terrein) AS BIGINT) AS totaal_semi_bebouwd_terrein,
    CAST(trim(stortplaats) AS BIGINT) AS stortplaats,
    CAST(trim(wrakkenopslagplaats) AS BIGINT) AS wrakkenopslagplaats,
    CAST(trim(begraafplaats) AS BIGINT) AS begraafplaats,
    CAST(trim(delfstofwinplaats) AS BIGINT) AS delfstofwinplaats,
    CAST(trim(bouwterrein) AS BIGINT) AS bouwterrein,
    CAST(trim(semi_verhard_overig_terrein) AS BIGINT) AS semi_verhard_overig_terrein,
    CAST(trim(totaal_recreatieterrein) AS BIGINT) AS totaal_recreatieterrein,
    CAST(trim(park_en_plantsoen) AS BIGINT) AS park_en_plantsoen,
    CAST(trim(sportterrein) AS BIGINT) AS sportterrein,
    CAST(trim(volkstuin) AS BIGINT) AS volkstuin,
    CAST(trim(dagrecreatief_terrein) AS BIGINT) AS dagrecreatief_terrein,
    CAST(trim(verblijfsrecreatief_terrein) AS BIGINT) AS verblijfsrecreatief_terrein,
    CAST(trim(totaal_agrarisch_terrein) AS BIGINT) AS totaal_agrarisch_terrein,
    CAST(trim(terrein_voor_glastuinbouw) AS BIGINT) AS terrein_voor_glastuinbouw,
    CAST(trim(overig_agrarisch_terrein) AS BIGINT) AS overig_agrarisch_terrein,
    CAST(trim(totaal_bos_en_open_natuurlijk_terrein) AS BIGINT) AS totaal_bos_en_open_natuurlijk_terrein,
    CAST(trim(bos) AS BIGINT) AS bos,
    CAST(trim(open_droog_natuurlijk_terrein) AS BIGINT) AS open_droog_natuurlijk_terrein,
    CAST(trim(open_nat_natuurlijk_terrein) AS BIGINT) AS open_nat_natuurlijk_terrein,
    CAST(trim(totaal_binnenwater) AS BIGINT) AS totaal_binnenwater,
    CAST(trim(ijsselmeer_markermeer) AS BIGINT) AS ijsselmeer_markermeer,
    CAST(trim(afgesloten_zeearm) AS BIGINT) AS afgesloten_zeearm,
    CAST(trim(rijn_en_maas) AS BIGINT) AS rijn_en_maas,
    CAST(trim(randmeer) AS BIGINT) AS randmeer,
    CAST(trim(spaarbekken) AS BIGINT) AS spaarbekken,
    CAST(trim(recreatief_binnenwater) AS BIGINT) AS recreatief_binnenwater,
    CAST(trim(binnenwater_voor_delfstofwinning) AS BIGINT) AS binnenwater_voor_delfstofwinning,
    CAST(trim(vloei_en_of_slibveld) AS BIGINT) AS vloei_en_of_slibveld,
    CAST(trim(overig_binnenwater) AS BIGINT) AS overig_binnenwater,
    CAST(trim(totaal_buitenwater) AS BIGINT) AS totaal_buitenwater,
    CAST(trim(waddenzee_eems_dollard) AS BIGINT) AS waddenzee_eems_dollard,
    CAST(trim(oosterschelde) AS BIGINT) AS oosterschelde,
    CAST(trim(westerschelde) AS BIGINT) AS westerschelde,
    CAST(trim(noordzee) AS BIGINT) AS noordzee,
         row_number() OVER (PARTITION BY CAST(trim(id) AS BIGINT) ORDER BY fetched_at DESC, page_id DESC, entry_no ASC) AS rn
  FROM asof_stage WHERE regio_key IN (SELECT regio_key FROM regions))
WHERE rn = 1
